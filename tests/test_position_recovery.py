import numpy as np
import pytest

from overbank.functions.tiles import TILE_FIELDS, split_into_tiles
from overbank.plans.imagery.recovery import recovered_patch_positions
from overbank.sources.store import Outputs
from tests.support import (
    write_input_tables,
    create_df,
    select_windows_sequentially,
    collect_sorted_tuples,
)


def test_positions_are_recovered_only_when_all_chunk_sizes_match(spark, tmp_path):
    rng = np.random.default_rng(8)
    tiles, patches, expected = [], [], []
    for year in (2020, 2021):
        mask = rng.random((70, 100)) < 0.01
        tiles += [
            ("Marsh", year, *mask.shape, *tile.values())
            for tile in split_into_tiles(mask[None])
        ]
        selected_windows = select_windows_sequentially(mask)
        for index, (origin, window) in enumerate(
            selected_windows[:-1] if year == 2020 else selected_windows
        ):
            chunk_id, local_patch = divmod(index, 9)
            patch_key = {
                "state": "Marsh",
                "event_year": year,
                "chunk_id": chunk_id,
                "local_patch": local_patch,
            }
            patches.append(patch_key | {"flood_mask": window.ravel().astype(np.int8)})
            outcome = (
                ("count_mismatch", None, None)
                if year == 2020
                else ("recovered", *origin)
            )
            expected.append((*patch_key.values(), window.mean(), *outcome))
    masks = create_df(
        spark,
        f"state string, event_year int, grid_height int, grid_width int, {TILE_FIELDS}",
        tiles,
    )
    data_dir = write_input_tables(spark, tmp_path, patches=patches, masks=masks)
    job_args = data_dir, f"{data_dir}/masks.parquet", str(tmp_path / "out")

    assert (
        collect_sorted_tuples(recovered_patch_positions(spark, *job_args, chunk_size=9))
        == expected
    )
    with pytest.raises(ValueError, match="saved number of patches"):
        recovered_patch_positions(spark, *job_args, chunk_size=9, strict=True)
    [mismatch] = Outputs(spark, job_args[-1]).read("chunk_mismatches").collect()
    assert (mismatch.event_year, mismatch.replayed_size - mismatch.saved_size) == (
        2020,
        1,
    )
