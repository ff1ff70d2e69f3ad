import pytest

from dockledger.llm import frames


@pytest.fixture(scope="package", autouse=True)
def small_slices():
    """Reduce the slice size so that small test corpora span many slices, as production batches do."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "SLICE_BYTES", 20_000)
        yield
