"""The load with type, range and key rules keeps whole lines of the files it names."""

from __future__ import annotations

from feedkeep import jobs
from tests.conftest import data_dir, duck_over

EXPECTED_SQL = r"""
WITH files AS (SELECT DISTINCT file_id, path FROM landed_files),
typed AS (
  SELECT *, CASE WHEN regexp_matches(replace(total_amount, ',', ''), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                 THEN try_cast(replace(total_amount, ',', '') AS DECIMAL(10,2)) END AS amount,
         CASE WHEN regexp_matches(order_timestamp_str, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
              THEN try_strptime(order_timestamp_str, '%Y-%m-%dT%H:%M:%S') END AS placed
  FROM order_rows JOIN files USING (file_id))
SELECT order_num, order_id, user_id, amount, placed, path,
       placed = max(placed) OVER (PARTITION BY order_id) AS latest
FROM typed
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND placed IS NOT NULL AND order_id NOT LIKE ' %' AND order_id NOT LIKE '% '
  AND (total_amount IS NULL OR amount IS NOT NULL) AND coalesce(amount >= 0, true)"""


def test_rows_are_latest_unbroken_lines(spark):
    folder = data_dir("sf0.001")
    lines = duck_over(folder).execute(EXPECTED_SQL).fetchall()
    got = jobs.load_orders_as_documented(spark, folder).collect()
    latest = {line[:6] for line in lines if line[6]}
    assert {r.order_id for r in got} == {line[1] for line in lines} and len(got) == len({r.order_id for r in got})
    assert all((r.order_num, r.order_id, r.user_id, r.total_amount, r.order_timestamp, r.source_path) in latest for r in got)
    assert all(r.source_path.endswith("/" + r.source_file_name) and f"://{r.source_bucket}/" in r.source_path for r in got)
    assert len({r.ingestion_timestamp for r in got}) == 1
