"""Keep and drop decisions, their reasons, and the report rows, on small hand-written catalogues."""

import datetime as dt

from tuneloop.operators import decisions as dec
from tuneloop.plans.reports import feed_rows

CATALOG = ("index_id long, database_id long, table_name string, index_name string, "
           "key_cols array<struct<name:string,descending:boolean>>, includes array<string>, is_primary boolean, "
           "is_unique boolean, created_at timestamp_ntz")
OLD, NEW, AS_OF = dt.datetime(2025, 1, 1), dt.datetime(2025, 11, 28), "2025-12-01 00:00:00"


def catalog(spark):
    def row(n, name, keys, includes=None, primary=False, created=OLD, table="T"):
        return n, 1, table, name, [(k.strip("-"), k.startswith("-")) for k in keys], includes, primary, False, created
    return spark.createDataFrame([
        row(1, "PK", ["Id"], primary=True),
        row(2, "A", ["x"], ["Id"]),                    # starts AB; the primary key is in every index
        row(3, "AB", ["x", "y"]),
        row(4, "AI", ["x"], ["z"]),                    # nothing else holds z
        row(5, "Twin1", ["w"], ["v"]), row(6, "Twin2", ["w"], ["v"]),
        row(7, "Idle", ["u", "t"]), row(8, "U", ["u"]),    # covered by an unused index only
        row(9, "Trial", ["s", "r"], created=NEW), row(10, "S", ["s"]),  # covered by one on trial only
        row(11, "Desc", ["-x"]), row(12, "Other", ["x"], table="V"),
    ], CATALOG)


def usage(spark):
    return spark.createDataFrame([(1, "T", "Idle", 0, 5), (1, "T", "PK", 0, 9), (1, "T", "A", 3, 3)],
                                 "database_id long, table_name string, index_name string, reads long, writes long")


def test_unused_and_redundant_indexes_go_and_protected_ones_stay(spark):
    rows = {r.index_name: (r.action, r.reason, r.covered_by)
            for r in dec.clean_up_indexes(catalog(spark), usage(spark), AS_OF).collect()}
    kept = ("keep", None, None)
    assert rows == {
        "PK": ("keep", "primary_or_unique", None), "A": ("drop", "redundant", "AI"), "AB": kept, "AI": kept,
        "Twin1": kept, "Twin2": ("drop", "redundant", "Twin1"), "Idle": ("drop", "unused", None), "U": kept,
        "Trial": ("keep", "on_trial", None), "S": kept, "Desc": kept, "Other": kept}


def test_actions_follow_greedy_order_then_drops(spark):
    keys = "database_id long, table_name string, index_name string, key_cols array<struct<name:string,descending:boolean>>, includes array<string>, "
    picks = spark.createDataFrame([(1, "T", "First", [("a", False)], [], 90, 5.0), (1, "T", "Second", [("b", False)], [], 10, 1.0)],
                                  keys + "score long, predicted_saving_pct double")
    proactive = spark.createDataFrame([(1, "T", "First", [("a", False)], [], 90, 20, False),
                                       (1, "T", "Second", [("b", False)], [], 80, 500, False),
                                       (1, "T", "Soon", [("c", False)], [], -10, 400, True)],
                                      keys + "score long, projected_score long, proactive boolean")
    rows = dec.decide_actions(picks, proactive, usage(spark), catalog(spark), AS_OF).orderBy("rank").collect()
    assert [(r.index_name, r.action, r.reason) for r in rows[:7]] == [
        ("First", "create", "greedy_pick"), ("Second", "create", "greedy_pick"), ("Soon", "create", "projected_load"),
        ("PK", "drop", "writes_without_reads"), ("Idle", "drop", "writes_without_reads"), ("A", "drop", "redundant"),
        ("Twin2", "drop", "redundant")]
    assert {r.action for r in rows[7:]} == {"keep"} and len(rows) == 15


def test_report_has_a_row_for_every_database(spark):
    databases = spark.createDataFrame([(1,), (2,)], "database_id long")
    actions = spark.createDataFrame(
        [(1, 2, "keep", "K", None, None, "kept")] + [(1, r, "create", f"I{r}", f"ddl{r}", [(7,), (9,)], "saves") for r in (5, 1, 4, 3)],
        "database_id long, rank int, action string, index_name string, ddl string, evidence array<struct<query_id:long>>, "
        "rationale string")
    changes = spark.createDataFrame([(2, 1, "B", "drop", None), (1, 1, "A", "create", 3.5)],
                                    "change_id long, database_id long, index_name string, action string, predicted_saving_pct double")
    savings = spark.createDataFrame([(1, 2.125), (2, None)], "change_id long, actual_saving_pct double")
    one, two = feed_rows(databases, actions, changes, savings).orderBy("database_id").collect()
    assert [tuple(r) for r in one.recommendations] == [
        (n + 1, f"I{r}", f"ddl{r}", "saves; most for queries 7, 9") for n, r in enumerate((1, 3, 4))]
    assert [tuple(r) for r in one.applied_changes] == [(1, "A", "create", 3.5, 2.13), (2, "B", "drop", None, None)]
    assert two.recommendations == [] and two.applied_changes == []
