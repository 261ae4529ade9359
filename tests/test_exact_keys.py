"""Keys and tables that earlier versions changed or failed on; all rows are made up."""
from shelfwise.plans.reviews import approx_reviewers_per_product
from shelfwise.sources.files import read_dictionary_csv, write_dictionary_csv
from shelfwise.workspace import new_run_dir


def test_csv_dictionary_keeps_keys(spark):
    rows = [("ana ", 1), (" bo", 2), ("", 3), ('a "b", c', 4), ("two\nlines", 5), (None, 6), ("back\\slash", 7)]
    path = new_run_dir(spark, "test_csv")
    write_dictionary_csv(spark.createDataFrame(rows, "user_id string, num long"), path)
    found = {r["num"]: r["user_id"] for r in read_dictionary_csv(spark, path, "user_id").collect()}
    assert found == {num: key for key, num in rows}


def test_reviewers_with_an_empty_key_count(spark):
    rows = [("p", ""), ("q", ""), ("q", "x"), ("r", None)]
    found = approx_reviewers_per_product(spark.createDataFrame(rows, "parent_asin string, user_id string"))
    assert {r["parent_asin"]: r["reviewers"] for r in found.collect()} == {"p": 1, "q": 2, "r": 0}
