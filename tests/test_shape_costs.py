"""Check that verifying shape equality shuffles stretches only once, using synthetic lines."""

import random

from tests.costs import measure_shuffle_bytes
from tests.support import frame, line
from trailweave.operators.stretches import shape_classes


def test_shape_class_verification_shuffles_each_stretch_once(spark):
    rng, results = random.Random(0), []
    paths = [[(x, rng.random()) for x in range(101)] for _ in range(50)]
    paths += [path[::-1] for path in paths]
    rows = [
        {"osm_id": osm_id, "geometry": line(*path)} for osm_id, path in enumerate(paths)
    ]
    lines_df = frame(spark, "roads", rows)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(shape_classes(lines_df, ["osm_id"]).collect())
    )
    assert shuffle_bytes < 50 * 100 * len(paths)
    assert sorted(results) == [(osm_id, 100, (osm_id % 50,)) for osm_id in range(100)]
