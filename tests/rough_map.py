"""Generate a small synthetic test map covering every data quality issue the inputs may have.

The map straddles the prime meridian, which is a tile boundary at every zoom level, and its change
events span a daylight saving time transition.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support import highway, line, member
from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.tags import CYCLEWAY_COLUMNS, CYCLEWAY_VALUES, NETWORK_LEVELS
from trailweave.functions.tiling import ZOOM_0_SCALE

SIZE, SPACING, NORTHING = 9, 360, 6_006_000
NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 10)

CLASSES = (
    ["residential"] * 3 + ["cycleway"] * 2 + ["primary", "path", "steps", "trunk", ""]
)
NETWORKS = [*NETWORK_LEVELS, "icn", "lcn", "LCN", ""]
ROLES = [""] * 9 + ["forward", "backward", "reverse", "alternative", "Forward"]
NAMES = ["", "", "", "Ridge", "ridge", "Café", "Café", 'a "b"\\\n\t${c} \U0001f6b2']
OPS = ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "DELETE", "update"]


class MessyMapGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        corners = [(column, row) for column in range(SIZE) for row in range(SIZE)]
        edges = [
            (a, b) for a in corners for b in corners if a < b and math.dist(a, b) == 1
        ]
        ids = [
            2**63 - 1,
            -(2**63),
            *self.random.sample(range(-50, 900), len(edges) - 2),
        ]
        self.random.shuffle(ids)
        self.corners = corners
        self.streets = dict(zip(edges, ids))
        self.shapes = {
            osm_id: self._draw(*edge) for edge, osm_id in self.streets.items()
        }

    def tables(self) -> dict[str, list[dict]]:
        members = self._members()
        highways = self._highways()
        nodes, ways, relations = self._extract()
        tables = {
            "route_members": members,
            "highways": highways,
            "roads": self._roads(highways),
            "member_changes": self._member_changes(members),
            "highway_changes": self._highway_changes(highways),
            "tile_requests": [self._request(index) for index in range(300)],
            "osm_diffs": self._diffs(nodes, ways, relations),
        }
        for rows in tables.values():
            rows += self.random.choices(rows, k=len(rows) // 8)
            self.random.shuffle(rows)
        unique_tables = {
            "osm_nodes": nodes,
            "osm_ways": ways,
            "osm_relations": relations,
        }
        return tables | unique_tables | {"mapping_rules": self._rules()}

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _or_null(self, value, null_rate: float = 0.05):
        return None if self._chance(null_rate) else value

    def _place(self, corner: tuple[float, float]) -> tuple[float, float]:
        return (corner[0] - 3) * SPACING or self.pick([0.0, -0.0]), NORTHING + corner[
            1
        ] * SPACING

    def _draw(self, a: tuple, b: tuple) -> list[dict]:
        (ax, ay), (bx, by) = self._place(a), self._place(b)
        jitter = self.pick([4, 30, 200])
        interior_points = [
            (
                round(
                    ax + fraction * (bx - ax) + self.random.uniform(-jitter, jitter), 2
                ),
                round(
                    ay + fraction * (by - ay) + self.random.uniform(-jitter, jitter), 2
                ),
            )
            for fraction in sorted(
                self.random.random() for _ in range(self.pick([0, 1, 2, 5]))
            )
        ]
        return line((ax, ay), *interior_points, (bx, by))[:: self.pick([1, -1])]

    def _shape(self, osm_id: int, mutation_rate: float = 0.08) -> list | None:
        shape = self.shapes.get(osm_id) or self.pick(list(self.shapes.values()))
        if not self._chance(mutation_rate):
            return shape
        first = shape[0]
        other_shape = self.pick(list(self.shapes.values()))
        invalid_points = [
            None,
            {"x": None, "y": 1.0},
            {"x": NAN, "y": 1.0},
            {"x": 1.0, "y": 3e7},
        ]
        shifted = [{"x": point["x"] + 7, "y": point["y"] - 9} for point in shape]
        invalid_shapes = [
            None,
            [],
            [first],
            [first, first],
            shape + [self.pick(invalid_points)],
        ]
        variants = [
            [first] + shape,
            shape[::-1],
            shape + [first],
            shape + other_shape,
            shifted,
        ]
        return self.pick(invalid_shapes + variants)

    def _walk(self) -> list[int]:
        """Return the way IDs of a loop around one grid cell or of a self-avoiding random walk."""
        x, y = self.pick([corner for corner in self.corners if max(corner) < SIZE - 1])
        path = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
        if self._chance(0.75):
            path = path[:1]
            for _ in range(self.pick([2, 8, 20, 40])):
                unvisited = [
                    c
                    for c in self.corners
                    if math.dist(c, path[-1]) == 1 and c not in path
                ]
                path += self.random.sample(unvisited, min(1, len(unvisited)))
        return [self.streets[min(a, b), max(a, b)] for a, b in zip(path, path[1:])]

    def _route_tags(self) -> dict:
        return {
            "route": self.pick(["bicycle", "hiking"] * 5 + ["mtb"]),
            "network": self.pick(NETWORKS),
            "name": self.pick(NAMES),
            "ref": self.pick(["", "", "7"]),
        }

    def _members(self) -> list[dict]:
        rows, ways = [], []
        for relation in range(-3, 25):
            ways = (
                ways[self.pick([0, 0, 1]) :]
                if ways and self._chance(0.3)
                else self._walk()
            )
            tags = self._route_tags()
            for way in ways + [1000 + relation] * self._chance(0.3):
                for role in sorted({self.pick(ROLES), self.pick(ROLES[:10])}):
                    rows.append(
                        member(relation, way, self._shape(way), role=role, **tags)
                    )
            for node in ways[:2]:
                nearby = self._place(
                    (self.random.uniform(0, SIZE), self.random.uniform(0, SIZE))
                )
                xy = self.pick(
                    [nearby, nearby, self._place(self.pick(self.corners)), (-2e7, 9e6)]
                )
                geom = self.pick([line(xy)] * 6 + [None, [None], line(xy, xy)])
                rows.append(
                    member(
                        relation, node, geom, role="guidepost", member_type=0, **tags
                    )
                )
            for child in self.random.sample(range(-3, 28), self.pick([0, 1, 1, 2])):
                rows.append(member(relation, child, None, member_type=2, **tags))
        return rows

    def _highway_tags(self) -> dict:
        values = [*CYCLEWAY_VALUES, "no", "no", "none", "Lane"]
        base_tags = {"highway": self.pick(CLASSES), "oneway": self.pick(["", "yes"])}
        if self._chance(0.5):
            return base_tags | {"cycleway": "lane"}
        cycleway_tags = {
            tag: self.pick(values) for tag in CYCLEWAY_COLUMNS if self._chance(0.35)
        }
        extra_tags = {
            "bicycle": self.pick(["", "", "yes", "designated", "no"]),
            "oneway_bicycle": self.pick(["", "", "no"]),
            "ramp_bicycle": self.pick(["", "yes"]),
            "junction": self.pick(["", "", "roundabout"]),
        }
        return base_tags | cycleway_tags | extra_tags

    def _highways(self) -> list[dict]:
        rates = dict.fromkeys(self.shapes, 0.1) | dict.fromkeys(range(1000, 1030), 0.8)
        return [
            highway(way, self._shape(way, rates[way]), **self._highway_tags())
            for way in rates
        ]

    def _roads(self, highways: list[dict]) -> list[dict]:
        rows = []
        for way in highways:
            shape = self._shape(way["osm_id"])
            segments = (
                [shape[:2], shape[1:]] if shape and self._chance(0.2) else [shape]
            )
            for segment in segments * self._chance(0.9):
                road_class = self.pick([way["highway"]] * 5 + ["motorway", None])
                rows.append(
                    {
                        "osm_id": way["osm_id"],
                        "highway": road_class,
                        "geometry": segment,
                    }
                )
        long_line = line((-90_000, NORTHING - 70_000), (95_000, NORTHING + 76_000))
        return rows + [{"osm_id": 5000, "highway": "trunk", "geometry": long_line}]

    def _time(self) -> datetime:
        return START + timedelta(minutes=20 * self.random.randrange(150))

    def _event(self, index: int) -> dict:
        changed_at = self._time()
        lag = self.pick([-5, 0, 1, 3600, 3600.001, 7200.5, 250_000, 3e6])
        return {
            "seq": 7 * index - 100,
            "batch_id": (
                index // 30 if self._chance(0.9) else self.random.randrange(-1, 6)
            ),
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(seconds=lag),
        }

    def _edit(self, index: int, row: dict, key_cols: list[str], change: dict) -> dict:
        def make_image(record: dict) -> dict | None:
            fields = {
                k: self._or_null(v, 0.02)
                for k, v in record.items()
                if k not in key_cols
            }
            return self._or_null(fields, 0.1)

        cdc = {
            "op": self.pick(OPS),
            "before": make_image(row),
            "after": make_image(row | change),
        }
        return self._event(index) | {name: row[name] for name in key_cols} | cdc

    def _member_changes(self, members: list[dict]) -> list[dict]:
        targets, events = self.random.sample(members, 45), []
        targets += [
            row | {"osm_id": way}
            for row, way in zip(targets, self._walk() + self._walk())
        ]
        for index in range(150):
            row = self.pick(targets)
            row = row | {"geometry": self._shape(row["osm_id"])}
            new_geom = {"geometry": self._shape(row["osm_id"], 1)}
            change = self.pick(
                [{}, {}, new_geom, self._route_tags(), {"role": self.pick(ROLES)}]
            )
            events.append(
                self._edit(index, row, ["relation_id", "osm_id", "member_type"], change)
            )
        return events

    def _highway_changes(self, highways: list[dict]) -> list[dict]:
        targets, events = self.random.sample(highways, 50), []
        targets += [
            row | {"osm_id": 2000 + index} for index, row in enumerate(targets[:8])
        ]
        for index in range(180):
            row = targets[0] if self._chance(0.3) else self.pick(targets)
            new_geom = {"geometry": self._shape(row["osm_id"], 1)}
            change = self.pick([{}, new_geom, self._highway_tags()])
            events.append(self._edit(index, row, ["osm_id"], change))
        return events

    def _request(self, index: int) -> dict:
        zoom = self.pick([0, 3, 4, 6, 9, 10, 11, 11, 12, 13, 14, 14, 14, 17, 22, 23])
        x, y = self._place(self.pick(self.corners))
        size = 2 * HALF_WORLD / 2**zoom
        west, south = x // size * size, y // size * size
        edge_cases = [
            (x, y, x, y),
            (-1e308, -1e308, 1e308, 1e308),
            (-3e7, y, 3e7, y),
            (3e7, y, 4e7, y),
        ]
        invalid = [(x + 1, y, x, y), (x, y, NAN, y), (-INF, y, x, y), (x, None, x, y)]
        bounds = self.pick(
            [(west, south, west + size, south + size)] * 12 + edge_cases + invalid
        )
        scale = ZOOM_0_SCALE / 2 ** (zoom + self.random.uniform(-0.7, 0.7))
        return {
            "request_id": index - 20,
            "requested_at": self._or_null(
                self._time() + timedelta(seconds=self.pick([0, 0.7]))
            ),
            "received_at": self._time(),
            "viewer_id": self._or_null(self.random.randrange(12), 0.3),
            "layer": self.pick(["route", "facility"] * 8 + ["Route", None]),
            "bbox": self._or_null(dict(zip(("xmin", "ymin", "xmax", "ymax"), bounds))),
            "scale_denominator": self.pick(
                [scale] * 40 + [None, 0.0, -1.0, NAN, INF, 5e-324]
            ),
        }

    def _node(self, node_id: int) -> dict:
        column, row = divmod(node_id % SIZE**2, SIZE)
        lon = (column - 3) / 300
        lat = 47.4 + row / 400 + math.sin(column + 3 * row) / 3000
        if node_id >= 2 * SIZE**2:
            lon, lat = self.pick([(None, lat), (lon, NAN), (180.1, lat), (lon, -85.06)])
        tags = self.pick([None, {}, {"b": "", "B": None}])
        return {"id": node_id, "lon": lon, "lat": lat, "tags": tags}

    def _way(self, way_id: int, edge: tuple) -> dict:
        # Each grid corner has two coincident nodes, so ways can touch without sharing a node.
        ids = [column * SIZE + row + self.pick([0, SIZE**2]) for column, row in edge]
        invalid = [
            None,
            [],
            ids[:1],
            ids + [None],
            ids + [7777],
            ids + [2 * SIZE**2],
            ids[:1] * 2,
        ]
        variants = [ids + ids[:1], [ids[0], self.random.randrange(SIZE**2), ids[1]]]
        tags = {
            key.replace("_", ":"): self._or_null(v)
            for key, v in self._highway_tags().items()
        }
        tags |= self.pick(
            [{}] * 6 + [{"service": "parking_aisle"}, {NAMES[-1]: NAMES[-1]}]
        )
        node_ids = self.pick([ids, ids[::-1]] * 25 + invalid + variants)
        return {"id": way_id, "node_ids": node_ids, "tags": self._or_null(tags)}

    def _relation(self, relation_id: int) -> dict:
        refs = [(1, way) for way in self._walk()]
        refs += self.random.sample(
            [(0, 3), (0, 165), (2, 1), (1, 7777), (3, 1), refs[0]], 2
        )
        members = [
            {
                "member_type": self._or_null(member_type, 0.02),
                "ref": self._or_null(ref, 0.02),
                "role": self._or_null(self.pick(ROLES)),
            }
            for member_type, ref in refs
        ]
        tags = {"type": self.pick(["route"] * 9 + ["superroute"]), **self._route_tags()}
        return {
            "id": relation_id,
            "members": self.pick([members] * 9 + [members + [None], [], None]),
            "tags": self._or_null(
                {key: self._or_null(v, 0.03) for key, v in tags.items()}
            ),
        }

    def _extract(self) -> tuple[list[dict], ...]:
        nodes = [self._node(node_id) for node_id in range(2 * SIZE**2 + 6)]
        ways = [self._way(way_id, edge) for edge, way_id in self.streets.items()]
        return nodes, ways, [self._relation(relation_id) for relation_id in range(24)]

    def _diffs(self, *extract: list[dict]) -> list[dict]:
        targets = [
            self.random.sample(elements, 8) + [{"id": 7777}] for elements in extract
        ]
        diffs = []
        for index in range(90):
            element_type = self.pick([0, 1, 2])
            payload = self._node(self.random.randrange(2 * SIZE**2 + 6))
            way = self._way(0, self.pick(list(self.streets)))
            relation = self._relation(0)
            payload |= way | relation if element_type == 2 else relation | way
            target = {
                "action": self.pick(["create", "modify", "modify", "delete", "redact"]),
                "element_type": self.pick([element_type] * 15 + [3]),
                "id": self.pick(targets[element_type])["id"],
            }
            diffs.append(self._event(index) | payload | target)
        return diffs

    def _rules(self) -> list[dict]:
        filters = [("highway", value) for value in (*CLASSES, "__any__")]
        filters += [
            ("oneway", "yes"),
            ("bicycle", None),
            ("cycleway", "__any__"),
            (NAMES[-1],) * 2,
        ]
        rules = []
        for rule_id in self.random.sample(range(-9, 99), 60):
            kind = self.pick(
                ["accept", "accept", "require", "reject", "column", "column", "note"]
            )
            key, value = self.pick(filters)
            target = self.pick([*"abcdefgh", NAMES[-1]])
            rules.append(
                {"rule_id": rule_id, "target": target, "kind": kind}
                | {"tag_key": key, "tag_value": value}
            )
        return rules
