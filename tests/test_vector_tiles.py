"""Round-trip tests that decode vector tiles and compare them with their source features."""

import json
import random
from pathlib import Path

from pyspark.sql import functions as F

from scoreatlas.operators.tiles import clip_to_tiles
from scoreatlas.plans import maps
from scoreatlas.plans.common_sql import FEATURES
from scoreatlas.plans.styling_sql import STYLED_FEATURES
from scoreatlas.sinks.vector_tiles import write_vector_tiles
from scoreatlas.storage.versions import require_version
from tests.support.builders import box, features
from tests.support.compare import (
    group_rows,
    select_columns,
    collect_rows,
    query_duckdb_rows,
)
from tests.support.plain_geometry import (
    distance_to_segment,
    is_inside,
    mercator,
    get_rings,
    get_segments,
    signed_area,
)
from tests.support.tile_reader import decode_tile_features


def read_published_tiles(manifest, folder):
    root = Path(require_version(str(folder)).path)
    assert sorted(row["tile_path"] for row in manifest) == sorted(
        str(path.relative_to(root)) for path in root.rglob("*.mvt")
    )
    tile_features = []
    for tile in manifest:
        data = (root / tile["tile_path"]).read_bytes()
        decoded = decode_tile_features(data)
        assert (tile["n_bytes"], tile["n_features"]) == (len(data), len(decoded))
        tile_features += [
            dict.fromkeys(maps.WEB_PROPERTIES) | tile | feature for feature in decoded
        ]
    return tile_features


def test_tiles_contain_every_feature_at_its_projected_location(
    spark, data_dir, tmp_path
):
    tile_features = read_published_tiles(
        collect_rows(maps.vector_tiles(spark, data_dir, str(tmp_path))),
        tmp_path / "tiles",
    )
    for part in tile_features:
        assert signed_area(part["rings"][0]) > 0
        assert all(
            len(get_segments(points)) == len(points) >= 3 for points in part["rings"]
        )
        assert all(
            -64 <= value <= 4096 + 64
            for points in part["rings"]
            for point in points
            for value in point
        )

    rng = random.Random(0)
    parts_by_feature = group_rows(tile_features, "zoom", "layer", *maps.WEB_PROPERTIES)
    for feature in query_duckdb_rows(
        f"FROM {STYLED_FEATURES} JOIN {FEATURES} USING (layer, fid)", data_dir
    ):
        source_rings = [
            points for points in get_rings(feature["geometry"]).values() if points
        ]
        for zoom in range(4, 9) if source_rings else ():
            parts = parts_by_feature.pop(
                (
                    zoom,
                    feature["layer"],
                    *(feature[name] for name in maps.WEB_PROPERTIES),
                )
            )
            rings_by_tile = {
                (part["tile_x"], part["tile_y"]): part["rings"] for part in parts
            }
            rings = [
                [mercator(point, 4096 << zoom) for point in points]
                for points in source_rings
            ]
            for _ in range(4):
                x, y = (
                    rng.uniform(min(values) - 50, max(values) + 50)
                    for values in zip(*rings[0])
                )
                if y > 0 and all(
                    distance_to_segment((x, y), a, b) > 32
                    for points in rings
                    for a, b in zip(points, points[1:] + points)
                ):
                    assert is_inside(
                        (x % 4096, y % 4096),
                        rings_by_tile.get((x // 4096, y // 4096), []),
                    ) == is_inside((x, y), rings)
    assert not parts_by_feature


def test_all_features_of_large_tile_are_readable_via_tilejson(spark, tmp_path):
    clipped_df = clip_to_tiles(features(spark, [[[box(1, 1, 2, 2)]]]), 0.5, zooms=[4])
    replicated_df = clipped_df.withColumn(
        "fid", F.expr("explode(sequence(-5, 30000))")
    ).selectExpr(
        "*",
        "IF(fid % 9 = 0, 'state', 'city') AS layer",
        "nullif(fid % 3, 0) / 2 AS score",
        "lpad(fid, 300, 'é') AS popup",
    )
    write_vector_tiles(replicated_df, str(tmp_path), ["fid", "score", "popup"])

    root = Path(require_version(str(tmp_path)).path)
    tilejson = json.loads((root / "tiles.json").read_text())
    fields = {"fid": "Number", "score": "Number", "popup": "String"}
    assert tilejson["vector_layers"] == [
        {"id": "city", "fields": fields},
        {"id": "state", "fields": fields},
    ]
    tile = (root / tilejson["tiles"][0].format(z=4, x=8, y=7)).read_bytes()
    assert len(tile) > 16 << 20
    actual = select_columns(
        [{"score": None} | feature for feature in decode_tile_features(tile)],
        "layer",
        *fields,
    )
    assert actual == collect_rows(
        replicated_df.select("layer", *fields).orderBy("layer", "fid")
    )
