"""Dropped-file batch jobs against reference SQL in DuckDB."""

import pytest

from scorewatch.plans import drops as D
from tests.oracle import assert_same

JOBS = [
    ("read_drop_files_batch", D.read_drop_files_batch, D.READ_DROP_FILES_BATCH_SQL),
    ("validate_drop_file_headers", D.validate_drop_file_headers, D.VALIDATE_DROP_FILE_HEADERS_SQL),
    ("quarantine_drop_file_rows", D.quarantine_drop_file_rows, D.QUARANTINE_DROP_FILE_ROWS_SQL),
    ("feature_drift_by_day", D.feature_drift_by_day, D.FEATURE_DRIFT_BY_DAY_SQL),
    ("stream_ingest_audit", D.stream_ingest_audit, D.STREAM_INGEST_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same(job(spark, tables), tables, sql, digits=12)


def test_score_drop_files_batch_shape(spark, data_dir):
    rows = D.score_drop_files_batch(spark, f"{data_dir}/sf0.01").collect()
    got = {r["model"]: r for r in rows}
    assert set(got) == {"forest_v3", "mlp_v3", "sentinel_v3"}
    assert got["forest_v3"]["metric"] == "auroc" and 0.0 <= got["forest_v3"]["value"] <= 1.0
    assert got["sentinel_v3"]["metric"] == "silhouette"
    assert got["forest_v3"]["rows"] <= got["sentinel_v3"]["rows"]
