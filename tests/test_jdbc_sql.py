from kassa.schemas import MONTH_TOTALS_TABLE, TRANSACTIONS_TABLE
from kassa.sinks.jdbc import create_table_sql, merge_sql


def test_create_table_has_key():
    sql = create_table_sql(MONTH_TOTALS_TABLE)
    assert sql.startswith("CREATE TABLE IF NOT EXISTS sales_per_month")
    assert "PRIMARY KEY (year, month)" in sql


def test_merge_replaces_every_other_column():
    pg = merge_sql(TRANSACTIONS_TABLE, "transactions_staging")
    assert "ON CONFLICT (transaction_id) DO UPDATE SET" in pg
    assert pg.count("= EXCLUDED.") == 11
    std = merge_sql(MONTH_TOTALS_TABLE, "s", dialect="standard")
    assert std.startswith("MERGE INTO sales_per_month t USING s s ON t.year = s.year AND t.month = s.month")
