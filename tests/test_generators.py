"""Seed tables: exact ids and names, reproducible draws, and valid keys and references."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tuneloop import schemas
from tuneloop.operators import constraints as cons
from tuneloop.session import new_path
from tuneloop.sources import generators as gen
from tuneloop.sources.versions import read_latest

AS_OF = "2025-12-01 00:00:00"


def _draw(seed, column, row_id, k):
    return int(hashlib.md5(f"{seed}:{column}:{row_id}".encode()).hexdigest()[:8], 16) % k


def test_departments_and_users_follow_the_seed_numbering(spark):
    deps = {r.department_id: r.name for r in gen.generate_departments(spark, 3).collect()}
    assert deps == {1: "Dept 1", 2: "Dept 2", 3: "Dept 3"}
    users = {r.user_id: r for r in gen.generate_users(spark, 3, 4).collect()}
    assert sorted(users) == list(range(1, 13))
    u = users[6]
    assert (u.department_id, u.display_name, u.email) == (2, "User 2-2", "user2_2@example.com")


def test_ticket_draws_match_a_row_by_row_computation(spark):
    rows = gen.generate_tickets(spark, AS_OF, n=300, departments=4, users=20, seed=7, partitions=3).collect()
    now = dt.datetime(2025, 12, 1)
    assert sorted(r.ticket_id for r in rows) == list(range(1, 301))
    for r in rows:
        i = r.ticket_id
        assert r.department_id == 1 + _draw(7, "department", i, 4)
        assert r.user_id == 1 + _draw(7, "user", i, 20)
        assert r.status == gen.STATUSES[_draw(7, "status", i, 4)]
        assert r.priority == 1 + _draw(7, "priority", i, 5)
        assert r.created_at == now - dt.timedelta(days=_draw(7, "age", i, 365))
        assert r.updated_at == now and r.title == f"Ticket {i} issue" and len(r.body) == 240
    assert {r.status for r in rows} == set(gen.STATUSES)
    assert {r.priority for r in rows} == {1, 2, 3, 4, 5}


def test_partitioning_does_not_change_the_tickets(spark):
    a = gen.generate_tickets(spark, AS_OF, n=500, partitions=1)
    b = gen.generate_tickets(spark, AS_OF, n=500, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_seeded_tables_pass_every_constraint_check(spark):
    root = new_path(spark, "seed")
    paths = gen.seed_tables(spark, root, AS_OF, tickets=2_000, departments=5, per_department=10)
    t = {name: spark.read.schema(schemas.TABLES[name]).parquet(p) for name, p in paths.items()}
    assert t["tickets"].count() == 2_000 and t["users"].count() == 50
    assert cons.check_primary_key(t["tickets"]).count() == 0
    assert cons.check_primary_key(t["users"], "user_id").count() == 0
    assert cons.check_not_null(t["tickets"]).count() == 0
    assert cons.check_lengths(t["departments"], t["users"], t["tickets"]).count() == 0
    assert cons.check_foreign_key(t["tickets"], t["users"], t["departments"]).count() == 0


def test_reset_then_append_round_trip(spark):
    root = new_path(spark, "reset")
    gen.seed_tables(spark, root, AS_OF, tickets=100, departments=2, per_department=3)
    paths = gen.reset_tables(spark, root)
    for name in ("departments", "users", "tickets"):
        assert read_latest(spark, f"{root}/{name}", schemas.TABLES[name]).count() == 0
    rows = gen.generate_departments(spark, 4)
    gen.append_rows(rows, paths["departments"])
    gen.append_rows(rows.filter(F.col("department_id") > 2), paths["departments"])
    got = read_latest(spark, f"{root}/departments", schemas.DEPARTMENTS)
    assert sorted(r.department_id for r in got.collect()) == [1, 2, 3, 3, 4, 4]
