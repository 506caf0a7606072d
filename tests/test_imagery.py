"""Test that tile-wise raster operators match the equivalent whole-image computations."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from overbank.functions import channels
from overbank.functions.tiles import split_into_tiles
from overbank.operators import catalog, coverage, layers, sampling
from overbank.operators.resampling import resample_to_grid
from overbank.plans.graph.structure import grid_edges
from overbank.plans.imagery import alignment, cutting, selection
from overbank.sources.store import Outputs
from overbank.sources.tables import event_calendar
from tests.support import (
    STATES,
    write_input_tables,
    create_df,
    table,
    collect_sorted_tuples,
)

EVENTS = [("Marsh", 2021, "2021-07-10", "2021-08-20")]
WINDOW_SCHEMA = (
    "area_id bigint, event_year int, window_index bigint, flood_fraction double"
)


class SceneArchive:
    """Test data builder that creates scene and tile rows from whole images."""

    def __init__(self):
        self.scenes, self.tiles = [], []

    def add(
        self,
        sensor: str,
        file_name: str,
        image: np.ndarray,
        readable: bool = True,
        **overrides,
    ) -> int:
        scene_id = len(self.scenes) + 1
        defaults = {"area_id": 1, "state": "Marsh", "event_year": 2021}
        defaults |= {"crs": "A", "origin_x": 0.0, "origin_y": 0.0, "pixel_size": 10.0}
        dims = dict(zip(("band_count", "height", "width"), image.shape))
        self.scenes.append(
            {
                "scene_id": scene_id,
                "sensor": sensor,
                "file_name": file_name,
                **defaults,
                **dims,
                **overrides,
            }
        )
        if readable:
            self.tiles += [
                {"scene_id": scene_id, **tile} for tile in split_into_tiles(image)
            ]
        return scene_id

    def frames(self, spark):
        return table(spark, "scenes", self.scenes), table(
            spark, "scene_tiles", self.tiles
        )

    def folder(self, spark, path) -> str:
        events_df = event_calendar(spark, EVENTS)
        return write_input_tables(
            spark,
            path,
            scenes=self.scenes,
            scene_tiles=self.tiles,
            flood_events=events_df,
        )


def build_mosaic(tiles_df) -> np.ndarray:
    tiles_by_row = {}
    for tile in tiles_df.orderBy("tile_row", "tile_col").collect():
        tiles_by_row.setdefault(tile.tile_row, []).append(
            np.reshape(tile.pixels, (-1, tile.height, tile.width))
        )
    return np.block(list(tiles_by_row.values()))


def test_classify_scenes_prefers_tags_to_dates_and_excludes_event_boundaries(spark):
    expected = {
        "PRE_FLOOD.tif": "pre",
        "mosaic_compressed_August_1_to_August_5.tif": "pre",
        "POST_FLOOD.tif": "flood",
        "FLOOD_WINDOW_July_1_to_July_10.tif": "pre",
        "July_1_to_July_11.tif": "flood",
        "August_20_to_August_30.tif": "post",
        "export.tif": "unknown",
    }
    archive = SceneArchive()
    for file_name in expected:
        archive.add("s1", file_name, np.ones((2, 1, 1)))
    archive.add("s1", "no_year.tif", np.ones((2, 1, 1)), event_year=None)
    archive.add(
        "s1", "no_event_May_1_to_May_9.tif", np.ones((2, 1, 1)), event_year=1999
    )
    classified_df = catalog.classify_scenes(
        archive.frames(spark)[0], event_calendar(spark, EVENTS)
    )
    expected |= dict.fromkeys(["no_year.tif", "no_event_May_1_to_May_9.tif"], "window")
    assert dict(collect_sorted_tuples(classified_df, "file_name", "stage")) == expected
    overlapping_df = classified_df.where("file_name = 'July_1_to_July_11.tif'")
    assert collect_sorted_tuples(
        overlapping_df, "overlap_days", "days_before", "days_after"
    ) == [(1, 1, 50)]


def test_layer_sources_selects_scenes_by_mode_and_reports_problems(spark, tmp_path):
    fully_valid = np.ones((2, 2, 2))
    half_valid = np.ones((2, 2, 2)) * [[1], [0]]
    archive = SceneArchive()
    earliest_id = archive.add("s1", "May_1_to_May_9", fully_valid)
    tied_id = archive.add("s1", "May_2_to_May_10", fully_valid)
    latest_id = archive.add("s1", "July_1_to_July_9", half_valid)
    expected_problems = {
        archive.add("s1", "FLOOD", np.ones((2, 3, 2))): "other_size",
        archive.add("s1", "POST", fully_valid[:1]): "too_few_bands",
        archive.add("s2", "PRE", np.ones((4, 2, 2)), readable=False): "unreadable",
        archive.add("s2", "POST", np.ones((4, 2, 2)), crs="B"): "other_crs",
        archive.add("s2", "POST", np.ones((4, 2, 2)), area_id=2): "no_radar_grid",
    }
    data_dir = archive.folder(spark, tmp_path)
    for mode, expected_ids in {
        "best_coverage": [earliest_id],
        "representative": [latest_id],
        "all": [earliest_id, tied_id, latest_id],
    }.items():
        sources_df = selection.layer_sources(spark, data_dir, mode)
        assert (
            dict(collect_sorted_tuples(sources_df, "scene_id", "problem"))
            == dict.fromkeys(expected_ids) | expected_problems
        )


def test_coverage_ignores_invalid_pixels_extra_bands_and_duplicate_tiles(
    spark, many_partitions
):
    image = np.ones((3, 33, 6))
    image[:2, 0] = [np.nan, np.inf, -9999, 0, 1e-7, 0], [
        np.nan,
        -np.inf,
        -9999,
        0,
        -1e-7,
        -5,
    ]
    archive = SceneArchive()
    archive.add("s1", "a", image, nodata=-9999.0)
    archive.tiles = archive.tiles[:1] * 50
    archive.add("s2", "b", image, readable=False)
    archive.add("s2", "c", image[:1, :1])
    archive.add("dem", "d", image)
    scenes_df, tiles_df = archive.frames(spark)
    assert collect_sorted_tuples(coverage.valid_coverage(scenes_df, tiles_df)) == [
        (1, 187, 187 / 198),
        (2, None, None),
        (3, 1, 1 / 6),
    ]
    previews_df = coverage.preview_coverage(scenes_df, tiles_df)
    assert collect_sorted_tuples(previews_df) == [
        (1, 33, 6, 187 / 198),
        (2, 33, 6, None),
        (3, 1, 6, 1 / 6),
    ]


def test_preview_coverage_is_within_tolerance_for_large_and_striped_scenes(spark):
    rows, cols = np.indices((1024, 700))
    archive = SceneArchive()
    patterns = [
        rows % 2 == 0,
        (rows + cols) % 4 == 0,
        rows > 2 * cols,
        (rows >= 0)[:1, :],
        (rows < 300)[:513, :3],
    ]
    for pattern in patterns:
        archive.add("s1", "scene", pattern[None])
    archive.tiles += archive.tiles[::7]
    expected_sizes = [(512, 350)] * 3 + [(1, 512), (512, 2)]
    assert collect_sorted_tuples(coverage.preview_coverage(*archive.frames(spark))) == [
        (scene_id, *size, pytest.approx(pattern.mean(), abs=0.005))
        for scene_id, (size, pattern) in enumerate(zip(expected_sizes, patterns), 1)
    ]


def test_preview_coverage_is_exact_for_small_scenes(spark, any_data_dir):
    exact_df = selection.scene_valid_coverage(spark, any_data_dir)
    approx_df = selection.approx_scene_coverage(spark, any_data_dir)
    assert collect_sorted_tuples(
        approx_df, "scene_id", "coverage"
    ) == collect_sorted_tuples(exact_df, "scene_id", "coverage")


@pytest.mark.parametrize(
    ("pixel_size", "shape"),
    [(30.0, (50, 40)), (10.0, (135, 70)), (3.0, (300, 70)), (0.25, (200, 200))],
)
def test_resampling_matches_per_pixel_bilinear_interpolation(
    spark, many_partitions, pixel_size, shape
):
    rng = np.random.default_rng(2)
    image = rng.choice([np.nan, np.inf, -1, *range(1, 20)], size=(1, *shape))
    archive = SceneArchive()
    archive.add(
        "dem",
        "a",
        image,
        pixel_size=pixel_size,
        origin_x=12.0,
        origin_y=7.0,
        nodata=-1.0,
    )
    archive.tiles = archive.tiles[1:] * 2
    image[:, :32, :32] = np.nan

    expected = np.zeros((2, 140, 131))
    for row, col in np.ndindex(140, 131):
        y, x = (7 + (row + 0.5) * 10) / pixel_size - 0.5, (
            -12 + (col + 0.5) * 10
        ) / pixel_size - 0.5
        if -0.5 <= y < shape[0] - 0.5 and -0.5 <= x < shape[1] - 0.5:
            corners = product(
                [math.floor(y), math.floor(y) + 1], [math.floor(x), math.floor(x) + 1]
            )
            neighbours = [
                (r, c) for r, c in corners if 0 <= r < shape[0] and 0 <= c < shape[1]
            ]
            samples = [
                (image[0, r, c], (1 - abs(y - r)) * (1 - abs(x - c)))
                for r, c in neighbours
            ]
            valid_samples = [
                (value, weight) for value, weight in samples if 0 < value < np.inf
            ]
            if sum(weight for _, weight in valid_samples) > 1e-6:
                values, weights = zip(*valid_samples)
                expected[0, row, col] = np.average(values, weights=weights)

    scenes_df, tiles_df = archive.frames(spark)
    grid = expr(
        "struct(140 AS height, 131 AS width, 0D AS origin_x, 0D AS origin_y, 10D AS pixel_size)"
    )
    assert expected.any()
    resampled_df = resample_to_grid(
        scenes_df.withColumn("grid", grid), tiles_df, ["scene_id"], 2
    )
    np.testing.assert_allclose(build_mosaic(resampled_df), expected, rtol=1e-6)


def test_reflectance_is_scaled_per_scene_and_composites_ignore_zeros(spark, tmp_path):
    first_image, second_image = np.zeros((2, 4, 1, 40))
    first_image[0, 0, [0, 39]], first_image[1, 0, :2] = (1.5, 5000), (1.5, 0.2)
    second_image[1, 0, 1] = 0.4
    archive = SceneArchive()
    archive.add("s1", "PRE", np.ones((2, 1, 40)))
    for image in (first_image, second_image, np.zeros((4, 1, 40))):
        archive.add("s2", "PRE", image)
    composite_df = alignment.AlignedScenes(
        spark, archive.folder(spark, tmp_path), "composite"
    ).optical()
    blue, green, *_ = build_mosaic(composite_df)[:, 0]
    np.testing.assert_allclose(
        [*blue[[0, 39]], *green[:3]], [0.00015, 0.5, 1, 0.3, 0], rtol=1e-6
    )


@pytest.fixture(scope="module")
def flooded_area(spark, tmp_path_factory):
    """Return a data directory and the expected images for one area-year with only the required layers."""
    rng = np.random.default_rng(3)
    pre_image = rng.normal(-9, 0.2, (2, 100, 75)).astype(np.float32)
    flood_image = pre_image.copy()
    flood_image[:, 20:45, 10:70] = -25
    elevation_m = rng.uniform(0, 3000, (1, 100, 75)).astype(np.float32)
    archive = SceneArchive()
    archive.add("s1", "PRE", pre_image)
    archive.add("s1", "FLOOD", flood_image)
    archive.add("dem", "DEM", elevation_m, event_year=None)
    archive.add("s1", "PRE", pre_image, area_id=2)
    archive.add("s1", "FLOOD", flood_image, area_id=2)
    expected_images = {
        "s1_pre": channels.with_polarisation_mixes(
            channels.scaled_backscatter(pre_image)
        ),
        "s1_flood": channels.with_polarisation_mixes(
            channels.scaled_backscatter(flood_image)
        ),
        "s2_flood": np.zeros((10, 100, 75)),
        "dem": np.clip(elevation_m / 2700, 0, 1),
        "flood_mask": (flood_image[:1] == -25).astype(int),
    }
    return archive.folder(spark, tmp_path_factory.mktemp("area")), expected_images


@pytest.mark.parametrize(("size", "stride"), [(8, 8), (40, 12), (5, 37)])
def test_stored_patches_match_layer_slices(spark, flooded_area, tmp_path, size, stride):
    data_dir, expected_images = flooded_area
    cutting.scene_patch_index(
        spark, data_dir, str(tmp_path), size=size, stride=stride, chunk_size=7
    )
    patches = (
        Outputs(spark, str(tmp_path))
        .read("patches")
        .orderBy("chunk_id", "local_patch")
        .collect()
    )

    origins = product(range(0, 101 - size, stride), range(0, 76 - size, stride))
    [mask] = expected_images["flood_mask"]
    flood_fractions = {
        (top, left): mask[top : top + size, left : left + size].mean()
        for top, left in origins
    }
    dry_origins = [
        origin for origin, fraction in flood_fractions.items() if fraction == 0
    ]
    expected_origins = sorted(
        [origin for origin, fraction in flood_fractions.items() if fraction >= 0.01]
        + dry_origins[4::5]
    )
    assert [
        (p.patch_id, p.area_id, p.pixel_row, p.pixel_col, p.chunk_id, p.local_patch)
        for p in patches
    ] == [
        (patch_id, 1, *origin, *divmod(patch_id, 7))
        for patch_id, origin in enumerate(expected_origins)
    ]
    for patch, (layer, image) in product(patches, expected_images.items()):
        window = image[
            :,
            patch.pixel_row : patch.pixel_row + size,
            patch.pixel_col : patch.pixel_col + size,
        ]
        np.testing.assert_allclose(patch[layer], window.ravel(), atol=1e-7)


def test_patch_extraction_raises_when_no_window_fits(spark, flooded_area):
    with pytest.raises(ValueError, match="No patches"):
        cutting.scene_patch_index(spark, flooded_area[0], size=128, stride=128)


def test_layer_previews_sample_every_twelfth_pixel(spark, flooded_area):
    data_dir, expected_images = flooded_area
    previews_pdf = (
        alignment.layer_previews(spark, data_dir).where("area_id = 1").toPandas()
    )
    previews_pdf = previews_pdf.sort_values(["pixel_row", "pixel_col"])
    pre_vh = expected_images["s1_pre"][1]
    flood_vh = expected_images["s1_flood"][1]
    expected = {
        "s1_pre_vh": pre_vh,
        "s1_flood_vh": flood_vh,
        "vh_change": flood_vh - pre_vh,
    }
    expected |= {layer: expected_images[layer][0] for layer in ("dem", "flood_mask")}
    assert set(previews_pdf["layer"]) == set(expected)
    for layer, layer_pdf in previews_pdf.groupby("layer"):
        values = expected[layer][::12, ::12].ravel()
        np.testing.assert_allclose(layer_pdf["value"], values, atol=1e-7)
        np.testing.assert_allclose(
            layer_pdf["stretched_value"],
            (values - values.min()) / np.ptp(values),
            atol=1e-5,
        )


def test_stored_layers_are_built_once_unless_forced(spark, flooded_area, tmp_path):
    def save_and_list_new_layers(**options):
        index_df = alignment.layer_index(
            spark, flooded_area[0], str(tmp_path), **options
        )
        return collect_sorted_tuples(
            index_df.where("status != 'skipped_existing'"), "area_id", "layer"
        )

    assert len(save_and_list_new_layers()) == 5
    initial_files = set(tmp_path.rglob("*"))
    assert save_and_list_new_layers() == []
    assert set(tmp_path.rglob("*")) == initial_files
    assert save_and_list_new_layers(rebuild="layer = 'dem'") == [(1, "dem")]
    stored_df = alignment.stored_layers(Outputs(spark, str(tmp_path))).read()
    assert stored_df.schema == spark.createDataFrame([], layers.LAYER_SCHEMA).schema
    np.testing.assert_allclose(
        build_mosaic(stored_df.where("layer = 'dem'")),
        flooded_area[1]["dem"],
        atol=1e-7,
    )


def test_current_and_legacy_sampling_differ_on_dry_windows(spark):
    windows_df = create_df(
        spark, WINDOW_SCHEMA, [(1, 2021, index, 0.0) for index in range(10)]
    )
    assert collect_sorted_tuples(
        sampling.sample_windows(windows_df), "window_index"
    ) == [(4,), (9,)]
    assert collect_sorted_tuples(
        sampling.sample_windows_legacy(windows_df), "window_index"
    ) == [(0,)]


def test_legacy_sampling_matches_sequential_reference_across_blocks(
    spark, many_partitions
):
    rng = np.random.default_rng(4)
    rows = [
        (area_id, 2021, index * 5000, rng.choice([0, 0, 0.005, 0.5]))
        for area_id in (1, 2)
        for index in range(400)
    ]
    expected = {1: [], 2: []}
    for area_id, _, index, flood_fraction in rows:
        if flood_fraction >= 0.01 or not (flood_fraction or len(expected[area_id]) % 5):
            expected[area_id].append((area_id, index, flood_fraction == 0))
    sampled_df = sampling.sample_windows_legacy(create_df(spark, WINDOW_SCHEMA, rows))
    assert (
        collect_sorted_tuples(sampled_df, "area_id", "window_index", "is_empty_kept")
        == expected[1] + expected[2]
    )


def test_selection_prefers_usable_scene_to_invalid_scene_with_higher_coverage(
    spark, tmp_path
):
    fully_valid = np.full((2, 2, 2), -9.0)
    half_valid = np.full((2, 2, 2), -25.0) * [[1], [0]]
    archive = SceneArchive()
    archive.add("s1", "FLOOD one band", fully_valid[:1])
    archive.add("s1", "FLOOD other size", np.ones((2, 3, 3)))
    archive.add("dem", "unreadable", fully_valid[:1], readable=False, event_year=None)
    usable_ids = [
        archive.add("s1", "PRE", fully_valid),
        archive.add("s1", "FLOOD", half_valid),
        archive.add("dem", "", fully_valid[:1], event_year=None),
    ]
    data_dir = archive.folder(spark, tmp_path)
    assert collect_sorted_tuples(
        selection.layer_sources(spark, data_dir), "scene_id", "problem"
    ) == [(scene_id, None) for scene_id in usable_ids]
    assert collect_sorted_tuples(
        alignment.flood_extent(spark, data_dir),
        "flooded_pixels",
        "flood_pixel_fraction",
    ) == [(2, 0.5)]
    assert collect_sorted_tuples(
        selection.catalog_summary(spark, data_dir), "stage", "scene_count"
    ) == [("flood", 3), ("pre", 1)]


def test_late_arriving_tile_rebuilds_only_its_layer_and_masks_read_stored_layers(
    spark, tmp_path
):
    archive = SceneArchive()
    layers_dir = str(tmp_path / "layers")
    for file_name in ("PRE", "FLOOD"):
        archive.add("s1", file_name, np.full((2, 1, 40), -9.0))
    complete_dir = archive.folder(spark, tmp_path / "complete")
    archive.tiles.pop()
    initial_extent_df = alignment.flood_extent(
        spark, archive.folder(spark, tmp_path / "early"), layers_dir=layers_dir
    )
    assert collect_sorted_tuples(initial_extent_df, "flooded_pixels") == [(8,)]
    index_df = alignment.layer_index(spark, complete_dir, layers_dir)
    assert collect_sorted_tuples(index_df, "layer", "status") == [
        ("s1_flood", "saved"),
        ("s1_pre", "skipped_existing"),
    ]
    extent_df = alignment.flood_extent(spark, complete_dir, layers_dir=layers_dir)
    assert collect_sorted_tuples(extent_df, "flooded_pixels") == [(0,)]
    assert any(layers_dir in path for path in extent_df.inputFiles())
    assert not any(complete_dir in path for path in extent_df.inputFiles())


def test_two_areas_produce_one_valid_patch_table_for_models_and_graphs(spark, tmp_path):
    archive = SceneArchive()
    output_dir = str(tmp_path / "out")
    for area_id in (1, 2):
        archive.add("s1", "PRE", np.full((2, 8, 16), -9.0), area_id=area_id)
        archive.add("s1", "FLOOD", np.full((2, 8, 16), -23.0), area_id=area_id)
        archive.add(
            "dem",
            "DEM",
            np.full((1, 8, 16), 270.0 * area_id),
            area_id=area_id,
            event_year=None,
        )
    archive.add("s1", "PRE", np.ones((2, 8, 16)), area_id=3)
    rain_readings = [
        {"state_name": "Marsh", "obs_date": "2021-08-01", "avg_rainfall": amount}
        for amount in "15"
    ]
    write_input_tables(
        spark, tmp_path, states=STATES, rain_readings=rain_readings, river_readings=[]
    )
    dataset_df = cutting.scene_patch_dataset(
        spark, archive.folder(spark, tmp_path), output_dir
    )
    columns = (
        "local_patch",
        "dem_c0_mean",
        "s1_change_c0_max",
        "is_flood",
        "rain_mean",
        "rain_std",
        "river_max",
    )
    expected = [
        (patch, 0.1 * (1 + patch // 2), -0.4, 1, 3, math.sqrt(8), 0)
        for patch in range(4)
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(dataset_df, *columns), expected, atol=1e-6
    )
    assert collect_sorted_tuples(
        grid_edges(spark, output_dir), "src_patch_id", "dst_patch_id"
    ) == [(0, 1), (1, 0), (2, 3), (3, 2)]
    assert collect_sorted_tuples(
        Outputs(spark, output_dir).read("skipped_area_years")
    ) == [(3, 2021, ["s1_flood", "dem"])]


def test_preview_coverage_samples_subset_of_tiles_for_very_large_scene(spark):
    scenes_df = table(
        spark,
        "scenes",
        [{"scene_id": 1, "sensor": "s1", "height": 32 * 400, "width": 32 * 400}],
    )
    pixel_expr = "float(pmod(hash(id), 10) < 3 OR id % 400 < 100)"
    tile_exprs = (
        "1L AS scene_id",
        "int(id / 400) AS tile_row",
        "int(id % 400) AS tile_col",
        "32 AS height",
        "32 AS width",
    )
    tiles_df = spark.range(400 * 400).selectExpr(
        *tile_exprs, f"array_repeat({pixel_expr}, 1024) AS pixels"
    )
    assert coverage.preview_coverage(
        scenes_df, tiles_df
    ).first().coverage == pytest.approx(0.25 + 0.75 * 0.3, abs=0.02)
    per_tile_coverage = [
        coverage.preview_coverage(scenes_df, tiles_df.where(f"id = {tile_id}"))
        .first()
        .coverage
        for tile_id in range(10)
    ]
    assert sorted(per_tile_coverage) == [0] * 9 + [pytest.approx(10 / 400**2)]
