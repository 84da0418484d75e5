from pathlib import Path

import pytest

from cohortspark.session import run_together
from cohortspark.sources.scratch import materialise, scratch_scope, get_checkpoint_dir


@pytest.fixture
def new_tables(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_tables = set(checkpoint_dir.rglob("table-*"))
    return lambda: len(set(checkpoint_dir.rglob("table-*")) - existing_tables)


def test_scratch_scope_cleans_up_only_its_own_tables_on_error(spark, new_tables):
    existing_df = materialise(spark.range(3))
    with pytest.raises(InterruptedError), scratch_scope(spark):
        run_together(spark, [lambda: materialise(existing_df)] * 2)
        assert new_tables() == 3
        raise InterruptedError
    assert new_tables() == 1 and existing_df.count() == 3
