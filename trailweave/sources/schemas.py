"""Declared schemas of the input tables, as column names and Spark SQL types."""

Columns = dict[str, str]

LINE_TYPE = "array<struct<x:double,y:double>>"
BBOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
TAGS_TYPE = "map<string,string>"
MEMBERS_TYPE = "array<struct<member_type:int,ref:bigint,role:string>>"

# OSM tags stored in the highways table, with ":" replaced by "_".
HIGHWAY_TAGS = (
    "highway",
    "bicycle",
    "oneway",
    "oneway_bicycle",
    "cycleway",
    "cycleway_left",
    "cycleway_right",
    "cycleway_both",
    "ramp_bicycle",
    "junction",
)

MEMBER_KEY = ("relation_id", "osm_id", "role", "member_type")


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _to_struct_type(columns: Columns) -> str:
    return (
        "struct<"
        + ",".join(f"{name}:{data_type}" for name, data_type in columns.items())
        + ">"
    )


_EVENT_COLUMNS = {
    "seq": "bigint",
    "batch_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
_HIGHWAY_COLUMNS = {"geometry": LINE_TYPE, **dict.fromkeys(HIGHWAY_TAGS, "string")}
_ROUTE_COLUMNS = {
    "route": "string",
    "geometry": LINE_TYPE,
    "ref": "string",
    "network": "string",
    "name": "string",
}

SCHEMAS: dict[str, Columns] = {
    "osm_nodes": {"id": "bigint", "lon": "double", "lat": "double", "tags": TAGS_TYPE},
    "osm_ways": {"id": "bigint", "node_ids": "array<bigint>", "tags": TAGS_TYPE},
    "osm_relations": {"id": "bigint", "members": MEMBERS_TYPE, "tags": TAGS_TYPE},
    "osm_diffs": {
        **_EVENT_COLUMNS,
        "action": "string",
        "element_type": "int",
        "id": "bigint",
        "lon": "double",
        "lat": "double",
        "node_ids": "array<bigint>",
        "members": MEMBERS_TYPE,
        "tags": TAGS_TYPE,
    },
    "mapping_rules": {
        "rule_id": "bigint",
        "target": "string",
        "kind": "string",
        "tag_key": "string",
        "tag_value": "string",
    },
    "route_members": {
        "relation_id": "bigint",
        "osm_id": "bigint",
        "role": "string",
        "member_type": "int",
        **_ROUTE_COLUMNS,
    },
    "member_changes": {
        **_EVENT_COLUMNS,
        "op": "string",
        "relation_id": "bigint",
        "osm_id": "bigint",
        "member_type": "int",
        "before": _to_struct_type({"role": "string", **_ROUTE_COLUMNS}),
        "after": _to_struct_type({"role": "string", **_ROUTE_COLUMNS}),
    },
    "highways": {"osm_id": "bigint", **_HIGHWAY_COLUMNS},
    "highway_changes": {
        **_EVENT_COLUMNS,
        "op": "string",
        "osm_id": "bigint",
        "before": _to_struct_type(_HIGHWAY_COLUMNS),
        "after": _to_struct_type(_HIGHWAY_COLUMNS),
    },
    "roads": {"osm_id": "bigint", "highway": "string", "geometry": LINE_TYPE},
    "tile_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "viewer_id": "bigint",
        "layer": "string",
        "bbox": BBOX_TYPE,
        "scale_denominator": "double",
    },
}
