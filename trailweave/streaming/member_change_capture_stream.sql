SELECT * EXCLUDE (member_type) FROM $member_images WHERE member_type = 1
