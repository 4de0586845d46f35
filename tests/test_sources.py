"""Reading with declared schemas, CSV seeds, and publishing tables and views."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit import schemas
from martkit.sources import load_seed, publish_table, publish_view, read_source
from martkit.sources.readers import SchemaMismatch


def test_seed_keeps_text_byte_for_byte(spark, tmp_path):
    path = tmp_path / "raw_products.csv"
    path.write_text(
        "sku,name,type,price,description\n"
        'JAF-001,nutella jaffle,jaffle,1100,"nutella, banana"\n'
        "BEV-002,tea ,beverage,500,plain \n"
        'BEV-003,"say ""hi""",beverage,,\n',
        encoding="utf-8",
    )
    rows = load_seed(spark, str(path), schemas.RAW_PRODUCTS).collect()
    assert rows[0].description == "nutella, banana"
    assert rows[1].name == "tea " and rows[1].description == "plain "
    assert rows[2].name == 'say "hi"' and rows[2].price is None


def test_seed_parses_booleans_and_t_timestamps(spark, tmp_path):
    stores = tmp_path / "stores.csv"
    stores.write_text("id,name,opened_at,tax_rate\nS1,Philly,2016-09-01T00:00:00,0.06\n", encoding="utf-8")
    supplies = tmp_path / "supplies.csv"
    supplies.write_text("id,name,cost,perishable,sku,effective_at\nSUP-001,jam,300,True,A,\nSUP-002,foil,5,False,A,\n")
    s = load_seed(spark, str(stores), schemas.RAW_STORES).first()
    assert s.opened_at == dt.datetime(2016, 9, 1)
    flags = [r.perishable for r in load_seed(spark, str(supplies), schemas.RAW_SUPPLIES).collect()]
    assert flags == [True, False]


def test_read_source_rejects_missing_or_retyped_columns(spark, tmp_path):
    spark.createDataFrame([("a", 1)], "id string, name int").write.parquet(str(tmp_path / "raw_customers.parquet"))
    with pytest.raises(SchemaMismatch, match="name"):
        read_source(spark, str(tmp_path), "raw_customers")
    spark.createDataFrame([("a",)], "id string").write.parquet(str(tmp_path / "raw_stores.parquet"))
    with pytest.raises(SchemaMismatch, match="missing"):
        read_source(spark, str(tmp_path), "raw_stores")


def test_read_source_prunes_extra_columns(spark, tmp_path):
    spark.createDataFrame([("a", "b", 3)], "id string, name string, extra int").write.parquet(
        str(tmp_path / "raw_customers.parquet")
    )
    assert read_source(spark, str(tmp_path), "raw_customers").columns == ["id", "name"]


def test_publish_table_replaces_and_reads_itself(spark):
    first = publish_table(spark.range(3), "numbers", "silver", "test")
    assert first.count() == 3
    # Replace a table with rows computed from itself.
    again = publish_table(first.union(first), "numbers", "silver", "test")
    assert again.count() == 6
    publish_view(spark, spark.range(2), "numbers_view", "gold", "test")
    assert spark.table("test_gold__numbers_view").count() == 2


def test_publish_table_can_change_columns(spark):
    publish_table(spark.range(2), "shape", "silver", "test")
    out = publish_table(spark.range(2).selectExpr("id", "id * 2 AS twice"), "shape", "silver", "test")
    assert out.columns == ["id", "twice"]


def test_failed_write_leaves_the_old_table(spark):
    publish_table(spark.range(3), "steady", "silver", "test")
    broken = spark.range(3).selectExpr("if(id < 2, id, raise_error('stop')) AS id")
    with pytest.raises(Exception):
        publish_table(broken, "steady", "silver", "test")
    assert spark.table("test_silver.steady").count() == 3
