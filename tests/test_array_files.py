"""Tests for the array file readers. The hand-written files, valid or corrupt, are synthetic."""

import io
import json
import re
import zlib

import numpy as np
import pytest

from overbank.plans.deliveries import array_files
from overbank.sources import arrays, chunks, rasters
from overbank.sources.raster_formats import NPY, DecodedRaster, RasterFormat
from overbank.sources.store import Outputs
from tests.support import (
    write_input_tables,
    create_drive_files_df,
    read_input_rows,
    loaded,
    npy,
    collect_sorted_tuples,
    write_tree,
)

LAYER_NPY = npy(np.ones((2, 3, 4), np.float32))
GRID_METADATA = {
    "sensor": "s1",
    "crs": "EPSG:32742",
    "origin_x": 100.0,
    "origin_y": 900.0,
    "pixel_size": 10.0,
    "nodata": -9999,
}


def test_probe_matches_numpy_on_valid_and_corrupt_files(spark):
    v2_buffer = io.BytesIO()
    np.lib.format.write_array(v2_buffer, np.ones((2, 2), np.float32), version=(2, 0))
    files = [
        *(LAYER_NPY[:length] for length in range(len(LAYER_NPY) + 1)),
        *(
            npy(np.zeros(shape, dtype))
            for shape in [(), (0,), (5,), (2, 0, 3)]
            for dtype in ["u1", ">f8", "?", "U3"]
        ),
        npy(np.asfortranarray(np.ones((2, 3)))),
        v2_buffer.getvalue(),
        LAYER_NPY + b"extra",
        LAYER_NPY.replace(b"NUMPY", b"NUMBY"),
        LAYER_NPY.replace(b"'<f4'", b"'<f3'"),
        LAYER_NPY.replace(b"'shape'", b"'shapy'"),
        LAYER_NPY.replace(b"(2, 3, 4)", b"(2,-3, 4)"),
        LAYER_NPY.replace(b"(2, 3, 4)", b"(2  3, 1)"),
        LAYER_NPY.replace(b"(2, 3, 4)", b"(24)     "),
        LAYER_NPY.replace(b"}", b" "),
        LAYER_NPY[:8] + b"\xff" * 200,
        b"\x93NUMPY\x02\x00" + b"\xff" * 200,
    ]
    probe_df = arrays.probe_arrays(
        create_drive_files_df(
            spark, {f"{index:04}.npy": data for index, data in enumerate(files)}
        )
    )
    expected = [
        None if array is None else list(array.shape) for array in map(loaded, files)
    ]
    assert [
        dims for _, dims in collect_sorted_tuples(probe_df, "file_path", "dims")
    ] == expected


def test_validates_large_files_in_folder_by_header_and_size(spark, tmp_path):
    large_npy = npy(np.ones((2, 300, 300), np.float32))
    folder = write_tree(
        tmp_path, {"whole.npy": large_npy, "cut.npy": large_npy[:-1], "_empty.npy": b""}
    )
    probe_df = array_files.array_file_probe(spark, "unused", folder)
    assert collect_sorted_tuples(probe_df, "file_path", "shape") == [
        ("_empty.npy", None),
        ("cut.npy", None),
        ("whole.npy", "2x300x300"),
    ]


def test_infers_expected_rank_from_file_path(spark):
    empty_npy = npy(np.ones((0, 3, 4), np.float32))
    files = dict.fromkeys(["a/DEM.npy", "a/x.NPY", "patches/old/x.npy"], LAYER_NPY)
    files |= dict.fromkeys(["a/empty.npy", "patches/DEM.npy"], empty_npy)
    assert collect_sorted_tuples(
        arrays.probe_arrays(create_drive_files_df(spark, files)),
        "file_path",
        "expected_rank",
        "status",
    ) == [
        ("a/DEM.npy", 2, "wrong_rank"),
        ("a/empty.npy", 3, "empty"),
        ("patches/DEM.npy", 4, "wrong_rank"),
        ("patches/old/x.npy", 3, "ok"),
    ]


def test_corrupt_layer_falls_back_to_next_version(spark):
    files = {
        "y/s1_pre_best_coverage.npy": LAYER_NPY[:-1],
        "y/s1_pre_b.npy": LAYER_NPY,
        "y/s1_pre_Z.npy": LAYER_NPY,
        "y/pre_a.npy": LAYER_NPY,
        "y/s2_post_composite.npy": b"",
        "y/_repair_s2_post_1.npy": LAYER_NPY,
    }
    assert collect_sorted_tuples(
        arrays.resolve_layer_files(create_drive_files_df(spark, files))
    ) == [
        ("y", "s1", "pre", 4, "y/s1_pre_Z.npy", 3),
        ("y", "s2", "post", 1, None, None),
    ]


def build_chunk_files(chunk_id: int, **overrides: bytes | None) -> dict[str, bytes]:
    contents = (
        dict.fromkeys(chunks.PREFIXES, npy(np.ones((3, 1, 2, 2), np.float32)))
        | overrides
    )
    return {
        f"a/patches/{prefix}_{chunk_id}.npy": data
        for prefix, data in contents.items()
        if data is not None
    }


def test_reports_first_validation_failure_per_chunk(spark):
    files = {
        **build_chunk_files(0),
        **build_chunk_files(1, X_dem=None, X_s1_pre=None, X_s2_pre=b""),
        **build_chunk_files(2, y_mask=b"", X_s2_flood=LAYER_NPY),
        **build_chunk_files(10, X_dem=npy(np.ones((2, 1, 2, 2), np.float32))),
        **build_chunk_files(11, y_mask=None),
        "b/patches/old/y_mask_0.npy": LAYER_NPY,
    }
    assert collect_sorted_tuples(
        chunks.validate_chunks(create_drive_files_df(spark, files))
    ) == [
        ("a/patches", 0, "valid", None, 3),
        ("a/patches", 1, "missing_layer", "X_s1_pre,X_dem", None),
        ("a/patches", 2, "bad_array", "X_s2_flood,y_mask", None),
        ("a/patches", 10, "count_mismatch", None, None),
        ("b/patches", None, "no_chunks", None, None),
    ]


def test_manifest_reports_skipped_chunks_then_raises_when_none_are_valid(
    spark, tmp_path
):
    data_dir = write_input_tables(
        spark,
        tmp_path,
        drive_files=create_drive_files_df(spark, build_chunk_files(0, X_dem=None)),
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="No patch chunk is valid"):
        array_files.chunk_manifest(spark, data_dir, outputs.folder)
    assert collect_sorted_tuples(outputs.read("skipped_chunks"), "status") == [
        ("missing_layer",)
    ]


def test_raster_ingest_matches_numpy_reference(spark, any_data_dir):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_input_rows(any_data_dir, "drive_files")
    }
    expected = []
    for path in sorted(filter(re.compile(r"[^/]+/raw/[^/]+\.npy").fullmatch, files)):
        image = loaded(files[path])
        grid = json.loads(files.get(path.removesuffix("npy") + "json", "null"))
        is_readable = grid and np.ndim(image) == 3 and not np.isnan(image).all()
        if not is_readable or len(image) < {"s1": 2, "s2": 4}.get(grid["sensor"], 1):
            continue
        for band, row, col in np.ndindex(
            len(image), -(-image.shape[1] // 32), -(-image.shape[2] // 32)
        ):
            tile = image[
                band, 32 * row : 32 * row + 32, 32 * col : 32 * col + 32
            ].astype(float)
            valid_pixels = tile[np.isfinite(tile) & (tile != grid["nodata"])]
            origin = (
                grid["origin_x"] + 32 * col * grid["pixel_size"],
                grid["origin_y"] - 32 * row * grid["pixel_size"],
            )
            mean = pytest.approx(valid_pixels.mean()) if valid_pixels.size else None
            expected.append(
                (
                    path,
                    band,
                    row,
                    col,
                    grid["sensor"],
                    *tile.shape,
                    *origin,
                    valid_pixels.size,
                    mean,
                )
            )
    assert expected
    assert (
        collect_sorted_tuples(array_files.raster_file_ingest(spark, any_data_dir))
        == expected
    )


PACKED_FORMAT = RasterFormat(
    ".packed",
    lambda stream: DecodedRaster(np.load(io.BytesIO(zlib.decompress(stream.read())))),
)


@pytest.mark.parametrize(
    ("raster_format", "encode", "in_folder"),
    [
        (NPY, npy, True),
        (NPY, lambda image: npy(np.asfortranarray(image)), True),
        (PACKED_FORMAT, lambda image: zlib.compress(npy(image)), False),
    ],
)
def test_stores_valid_rasters_losslessly_and_reports_rejects(
    spark, tmp_path, monkeypatch, raster_format, encode, in_folder
):
    monkeypatch.setattr(rasters, "VALUES_PER_STRIP", 5000)
    image = np.random.default_rng(0).normal(size=(2, 70, 40)).astype(np.float32)
    image[:, :35], image[0, 40, :2] = np.nan, (np.inf, -9999)
    images = {
        "good 100%": image,
        "one_band": image[:1],
        "flat": image[0],
        "blank": image * np.nan,
    }
    contents = {name: encode(array) for name, array in images.items()} | {
        "cut": encode(image)[:-9]
    }
    grids = dict.fromkeys(contents, json.dumps(GRID_METADATA)) | {
        "broken_grid": json.dumps(GRID_METADATA)[:-5]
    }
    contents |= dict.fromkeys(["no_grid", "broken_grid"], encode(image))
    files = {
        f"d/raw/{name}{raster_format.suffix}": content
        for name, content in contents.items()
    }
    files |= {f"d/raw/{name}.json": text.encode() for name, text in grids.items()}

    outputs = Outputs(spark, str(tmp_path / "out"))
    data_dir = write_input_tables(
        spark,
        tmp_path,
        drive_files=create_drive_files_df(spark, {} if in_folder else files),
    )
    folder = f"file://{write_tree(tmp_path / 'a tree', files)}" if in_folder else None
    array_files.raster_file_ingest(
        spark, data_dir, outputs.folder, raster_format, folder
    )

    assert collect_sorted_tuples(
        outputs.read("catalog"), "band_count", "height", "width", "nodata"
    ) == [(2, 70, 40, -9999)]
    assert outputs.read("rejected_rasters").count() == 6
    tiles = [
        np.reshape(pixels, (2, height, width))
        for *_, height, width, pixels in collect_sorted_tuples(outputs.read("tiles"))
    ]
    np.testing.assert_array_equal(np.block([tiles[:2], tiles[2:4], tiles[4:]]), image)
