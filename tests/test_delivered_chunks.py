"""Tests for building patches and graphs from chunk files. The hand-written files, valid or corrupt, are synthetic."""

import csv
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from overbank.functions.layers import LAYER_CHANNELS
from overbank.plans.deliveries import array_files
from overbank.plans.graph import delivered as graphs
from overbank.plans.graph.structure import ranked_grid_edges
from overbank.plans.statements import build_statement
from overbank.sources import chunk_patches
from overbank.sources.chunks import PREFIXES
from overbank.sources.store import Outputs
from tests.support import (
    STATES,
    write_input_tables,
    create_drive_files_df,
    read_input_rows,
    loaded,
    npy,
    run_sql,
    collect_sorted_tuples,
    write_tree,
)


def load_valid_chunks(files: dict[str, bytes]) -> dict[tuple, tuple[dict, list]]:
    """Load all chunk files without Spark and return each valid chunk's layer arrays and patch positions."""
    arrays_by_chunk = defaultdict(dict)
    for prefixes in (chunk_patches.LEGACY_PREFIXES, PREFIXES):
        for path, content in files.items():
            if (
                match := re.fullmatch(r"(.*/patches)/(\w+)_(\d+)\.npy", path)
            ) and match[2] in prefixes:
                arrays_by_chunk[match[1], int(match[3])][prefixes[match[2]]] = loaded(
                    content
                )
    valid_chunks = {}
    for (folder, chunk_id), arrays in sorted(arrays_by_chunk.items()):
        valid_arrays = {
            name: array
            for name, array in arrays.items()
            if np.ndim(array) in (4, 4 - (name == "dem"))
        }
        layers = {
            name: array
            for name, array in valid_arrays.items()
            if 0 < len(array) == len(valid_arrays.get("flood_mask", []))
        }
        if {"s1_pre", "s1_flood", "dem"} <= layers.keys():
            metadata = files.get(f"{folder}/patch_metadata_{chunk_id}.csv", b"").decode(
                "utf-8-sig"
            )
            positions = [
                (int(line["row"]), int(line["col"]))
                for line in csv.DictReader(metadata.splitlines())
            ]
            valid_chunks[folder, chunk_id] = layers, positions + [(None, None)] * len(
                layers["dem"]
            )
    return valid_chunks


def compute_graph_features(layers: dict, patch_index: int) -> np.ndarray:
    def get_layer(name):
        is_used = not name.startswith("s2") or {"s2_pre", "s2_flood"} <= layers.keys()
        return (
            layers[name][patch_index].reshape(LAYER_CHANNELS[name], -1).astype(float)
            if is_used
            else np.zeros((10, 1))
        )

    radar, optical = (
        [get_layer(f"{sensor}_pre"), get_layer(f"{sensor}_flood")]
        for sensor in ("s1", "s2")
    )
    blocks = [
        *radar,
        radar[1] - radar[0],
        get_layer("dem"),
        *optical,
        optical[1] - optical[0],
    ]
    return np.concatenate(
        [
            agg_fn(block, axis=1)
            for block in blocks
            for agg_fn in (np.mean, np.std, np.min, np.max)
        ]
    )


def assert_graphs_match(
    result, files: dict[str, bytes], state_years: list[tuple]
) -> None:
    nodes_by_graph = defaultdict(list)
    for (folder, chunk_id), (layers, positions) in load_valid_chunks(files).items():
        for patch_index, mask in enumerate(layers["flood_mask"]):
            node = (
                folder,
                chunk_id,
                patch_index,
                positions[patch_index],
                mask.mean(),
                compute_graph_features(layers, patch_index),
            )
            nodes_by_graph[folder.rsplit("/", 2)[0]].append(node)
    expected, scaled_features = [], []
    for nodes in nodes_by_graph.values():
        features = np.stack([node[-1] for node in nodes])
        scaled_features.append(
            (features - features.mean(0))
            / np.where(np.ptp(features, axis=0) > 0, features.std(0), 1)
        )
        for node_id, (
            folder,
            chunk_id,
            patch_index,
            position,
            flood_fraction,
            _,
        ) in enumerate(nodes):
            known_positions = [
                other[3]
                for other in nodes
                if other[0] == folder and None not in other[3]
            ]
            axes = [sorted(set(axis)) for axis in zip(*known_positions)]
            grid_offsets = [
                [
                    abs(axis.index(a) - axis.index(b))
                    for axis, a, b in zip(axes, position, other)
                ]
                for other in known_positions
                if position in known_positions
            ]
            state_year = folder.split("/")[2], int(folder.split("/")[3])
            graph_fields = (
                node_id,
                sum(max(offset) == 1 for offset in grid_offsets),
                state_years.index(state_year) if state_year in state_years else None,
            )
            expected.append(
                (
                    folder,
                    chunk_id,
                    patch_index,
                    *graph_fields,
                    flood_fraction,
                    int(flood_fraction >= 0.01),
                )
            )
    assert expected
    assert (
        collect_sorted_tuples(
            result.where("feature_index = 0").drop("feature_index", "scaled_value")
        )
        == expected
    )
    values = result.orderBy(
        "folder", "chunk_id", "local_patch", "feature_index"
    ).toArrow()["scaled_value"]
    np.testing.assert_allclose(values, np.vstack(scaled_features).ravel(), atol=1e-6)


def build_chunk_files(
    folder: str,
    chunk_id: int,
    positions: list[tuple],
    side: int = 2,
    **overrides: bytes | None,
) -> dict[str, bytes]:
    rng = np.random.default_rng(chunk_id)
    shapes = {
        prefix: (len(positions), LAYER_CHANNELS.get(layer, 1), side, side)
        for prefix, layer in PREFIXES.items()
    }
    arrays = {
        prefix: npy(rng.random(shape, np.float32)) for prefix, shape in shapes.items()
    }
    arrays |= {
        "y_mask": npy(rng.integers(0, 2, shapes["y_mask"], np.uint8))
    } | overrides
    files = {
        f"{prefix}_{chunk_id}.npy": content
        for prefix, content in arrays.items()
        if content is not None
    }
    lines = ["row,col", *(f"{row},{col}" for row, col in positions if row is not None)]
    files[f"patch_metadata_{chunk_id}.csv"] = "\n\n".join(lines).encode()
    return {f"{folder}/patches/{name}": content for name, content in files.items()}


DELIVERED_FILES = {
    **build_chunk_files("a/ready/Marsh/2021", 2, [(0, 0), (0, 50), (70, 0)]),
    **build_chunk_files(
        "a/ready/Marsh/2021",
        10,
        [(900, 50), (None, None)],
        X_s2_pre=b"",
        X_dem=npy(np.ones((2, 2, 2), np.float32)),
    ),
    **build_chunk_files(
        "a/ready/Marsh/2021",
        11,
        [(0, 9)],
        X_s1_pre=b"",
        X_pre=npy(np.ones((1, 4, 2, 2), np.float32)),
    ),
    **build_chunk_files(
        "a/ready/Marsh/2020",
        0,
        [(0, 0)],
        side=3,
        X_s1_pre=None,
        X_pre=npy(np.ones((1, 4, 3, 3), np.float32)),
    ),
    **build_chunk_files("b/ready/Marsh/2021", 2, [(0, 0), (0, 50)]),
}


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    rain_rows = [{"state_name": "Marsh", "obs_date": "2021-08-30", "avg_rainfall": "3"}]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("readings"),
        states=STATES,
        rain_readings=rain_rows,
        river_readings=[],
    )


def test_chunk_ingest_matches_numpy_reference(spark, any_data_dir, tmp_path):
    valid_chunks = load_valid_chunks(
        {
            row["file_path"]: row["file_bytes"]
            for row in read_input_rows(any_data_dir, "drive_files")
        }
    )
    chunk_rows = collect_sorted_tuples(array_files.complete_chunks(spark, any_data_dir))
    assert chunk_rows == [
        (*key, len(layers["dem"]), ",".join(sorted(layers)))
        for key, (layers, _) in valid_chunks.items()
    ]

    result = array_files.patch_chunk_ingest(spark, any_data_dir, str(tmp_path))
    total_patches = sum(count for *_, count, _ in chunk_rows)
    assert total_patches > 0
    assert collect_sorted_tuples(result, "patch_id") == [
        (patch_id,) for patch_id in range(total_patches)
    ]
    for patch in Outputs(spark, str(tmp_path)).read("patches").collect():
        layers, positions = valid_chunks[patch.folder, patch.source_chunk]
        for name in PREFIXES.values():
            assert patch[name] == (
                layers[name][patch.local_patch].ravel().tolist()
                if name in layers
                else None
            )
        assert (patch.pixel_row, patch.pixel_col) == positions[patch.local_patch]
        assert patch.folder.endswith(f"/{patch.state}/{patch.event_year}/patches")


def test_multiple_drives_produce_unique_patches_and_no_cross_drive_edges(
    spark, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    data_dir = write_input_tables(
        spark, tmp_path, drive_files=create_drive_files_df(spark, DELIVERED_FILES)
    )
    patches = array_files.patch_chunk_ingest(spark, data_dir, outputs.folder)
    assert (
        patches.select("state", "event_year", "chunk_id", "local_patch")
        .distinct()
        .count()
        == patches.count()
        == 8
    )
    edges = ranked_grid_edges(spark, outputs.folder).where(
        "src_patch_id < dst_patch_id"
    )
    assert collect_sorted_tuples(edges, "src_patch_id", "dst_patch_id") == [
        (1, 2),
        (1, 3),
        (2, 3),
        (3, 4),
        (6, 7),
    ]
    assert collect_sorted_tuples(
        outputs.read("skipped_chunks"), "chunk_id", "problem"
    ) == [(11, "no usable s1_pre")]
    assert collect_sorted_tuples(
        outputs.read("ignored_layers"), "chunk_id", "layer"
    ) == [(10, "s2_pre")]


def test_delivered_graphs_match_numpy_reference(spark, data_dir):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_input_rows(data_dir, "drive_files")
    }
    state_years = sorted(
        {
            (row["state"], row["year"])
            for row in run_sql(
                build_statement("monsoon_sequences"), data_dir
            ).to_pylist()
        }
    )
    assert_graphs_match(
        graphs.delivered_chunk_graph(spark, data_dir), files, state_years
    )


def test_reads_chunk_files_in_ranges_and_rebuilds_only_changed_graphs(
    spark, readings, tmp_path, monkeypatch
):
    monkeypatch.setattr(chunk_patches, "VALUES_PER_RANGE", 30)
    input_dir = write_tree(tmp_path / "tree", DELIVERED_FILES)
    output_dir = tmp_path / "out"
    store = graphs.stored_graphs(Outputs(spark, str(output_dir)))
    graphs.delivered_chunk_graph(spark, readings, str(output_dir), input_dir)
    assert collect_sorted_tuples(
        store.read("manifest"), "drive", "nodes", "edges", "neighbor_radius"
    ) == [("a", 6, 8, 1), ("b", 2, 2, 1)]
    assert collect_sorted_tuples(store.read("skipped_chunks"), "chunk_id") == [(11,)]
    assert collect_sorted_tuples(
        store.read("ignored_optical"), "chunk_id", "lacking"
    ) == [(10, ["s2_pre"])]
    assert store.read("chunk_summary").agg(F.sum("unknown_positions")).first() == (1,)
    assert [store.read(name).count() for name in ("sequences", "feature_scaler")] == [
        2 * 30,
        2 * 172,
    ]

    initial_paths = set(output_dir.rglob("*"))
    graphs.delivered_chunk_graph(spark, readings, str(output_dir), input_dir)
    assert set(output_dir.rglob("*")) == initial_paths

    late_files = build_chunk_files("b/ready/Marsh/2021", 3, [(8, 8)])
    result = graphs.delivered_chunk_graph(
        spark, readings, str(output_dir), write_tree(tmp_path / "tree", late_files)
    )
    assert_graphs_match(result, DELIVERED_FILES | late_files, [("Marsh", 2021)])
    [rebuilt_path] = set(output_dir.glob("graphs/nodes/*")) - initial_paths
    assert (
        collect_sorted_tuples(spark.read.parquet(str(rebuilt_path)), "drive")
        == [("b",)] * 3
    )
