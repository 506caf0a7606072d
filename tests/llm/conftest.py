import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the path of the edge-case dataset (extra nulls and duplicates), falling back to sf0.01."""
    return (
        f"{data_root}/odd"
        if os.path.isdir(f"{data_root}/odd")
        else f"{data_root}/sf0.01"
    )
