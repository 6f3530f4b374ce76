import pytest
from pyspark.sql import DataFrame

from cardlake.llm.tiles import CandidateGroups


@pytest.fixture
def rows_in_tiles(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles in each join pass."""
    row_counts = []
    assign_tiles = CandidateGroups._dealt

    def count_and_assign_tiles(groups: CandidateGroups, df: DataFrame) -> DataFrame:
        row_counts.append(df.count())
        return assign_tiles(groups, df)

    monkeypatch.setattr(CandidateGroups, "_dealt", count_and_assign_tiles)
    return row_counts
