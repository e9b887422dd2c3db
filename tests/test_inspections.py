"""Inspection report jobs against DuckDB references on the same decoded texts."""

import pytest

from gridwork.jobs import inspections as ji
from tests.helpers import assert_same_rows, duck

CASES = [
    ("inspection_token_grid", ji.INSPECTION_TOKEN_GRID_SQL),
    ("inspection_documents", ji.INSPECTION_DOCUMENTS_SQL),
    ("test_phases", ji.TEST_PHASES_SQL),
    ("inspection_headers", ji.INSPECTION_HEADERS_SQL),
    ("inspection_result_blocks", ji.INSPECTION_RESULT_BLOCKS_SQL),
    ("inspection_master", ji.INSPECTION_MASTER_SQL),
    ("inspection_rejects", ji.INSPECTION_REJECTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(ji, name)(spark, folder), duck(folder, sql))
