"""The ticket workload: current state, the four reads and the three writes.

Each write returns the table's next state as a DataFrame; storing it is the
caller's step (see ``tuneloop.plans.tickets``), because a Parquet table cannot
be updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneloop.functions.time import days_before, ts_lit
from tuneloop.session import checkpointed

TICKET_COLUMNS = ["ticket_id", "department_id", "user_id", "status", "priority",
                  "created_at", "updated_at", "title", "body"]


def current_tickets(tickets: DataFrame) -> DataFrame:
    """Latest version of every ticket: per ticket_id the row with the greatest updated_at.

    Rows equal in (ticket_id, updated_at) are copies, so any of them serves.
    ``row_number() == 1`` lets Spark cut each group down before the shuffle,
    and columns not used downstream are pruned through the window.
    """
    w = Window.partitionBy("ticket_id").orderBy(F.col("updated_at").desc())
    return (tickets.withColumn("_version", F.row_number().over(w))
            .filter(F.col("_version") == 1).drop("_version"))


def current_matching(tickets: DataFrame, condition) -> DataFrame:
    """Current tickets that satisfy ``condition``, without shuffling the whole table.

    A ticket's current row satisfies the condition only if that row itself
    does, so the matching rows are read (the condition reaches the scan) and
    those with a newer version anywhere are removed by an anti-join against
    just (ticket_id, updated_at). Copies of the newest row are then reduced
    to one. The result equals ``current_tickets(tickets).filter(condition)``.
    """
    hits = tickets.filter(condition)
    later = tickets.select(F.col("ticket_id").alias("_id"), F.col("updated_at").alias("_later"))
    newest = hits.join(later, (hits["ticket_id"] == later["_id"]) & (later["_later"] > hits["updated_at"]),
                       "left_anti")
    return newest.dropDuplicates(["ticket_id"])


def recent_active_tickets(tickets: DataFrame, users: DataFrame, departments: DataFrame,
                          dept: int = 3, statuses=("Open", "In Progress"),
                          limit: int = 200) -> DataFrame:
    """Newest matching tickets of a department, with the filer's and department's names.

    Status must equal one of ``statuses`` exactly. Both joins are inner, on the
    ticket's own department. Ties at the limit go to the lower ticket_id.
    """
    t = tickets.filter((F.col("department_id") == dept) & F.col("status").isin(list(statuses)))
    u = users.select("user_id", "display_name")
    d = departments.select("department_id", "name")
    return (t.join(u, "user_id").join(d, "department_id")
            .select("ticket_id", "status", "priority", "created_at", "display_name", "name")
            .orderBy(F.col("created_at").desc(), F.col("ticket_id").asc())
            .limit(limit))


def priority_distribution(tickets: DataFrame, dept: int = 3) -> DataFrame:
    """Ticket count per priority in one department; a null priority sorts first."""
    return (tickets.filter(F.col("department_id") == dept)
            .groupBy("priority").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("priority").asc_nulls_first()))


def tickets_in_range(tickets: DataFrame, as_of, dept: int = 3, days: int = 30,
                     limit: int = 500) -> DataFrame:
    """Newest tickets of a department created in ``[as_of - days, as_of]``, both ends included."""
    return (tickets.filter((F.col("department_id") == dept)
                           & F.col("created_at").between(days_before(as_of, days), ts_lit(as_of)))
            .select("ticket_id", "created_at", "status", "priority")
            .orderBy(F.col("created_at").desc(), F.col("ticket_id").asc())
            .limit(limit))


def user_leaderboard(tickets: DataFrame, users: DataFrame, dept: int = 3,
                     limit: int = 50) -> DataFrame:
    """Users with the most tickets filed against a department.

    Tickets are counted per user before the join (map-side combine), so the join
    sees one row per user instead of one per ticket; user_id is the users key,
    so the counts are the same as counting after the join.
    """
    counts = (tickets.filter(F.col("department_id") == dept)
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("ticket_count")))
    return (counts.join(users.select("user_id", "display_name"), "user_id")
            .select("user_id", "display_name", "ticket_count")
            .orderBy(F.col("ticket_count").desc(), F.col("user_id").asc())
            .limit(limit))


def _max_id(df: DataFrame, id_col: str, high_water=None):
    """Greatest id as a scalar subquery (0 for an empty table), never collected."""
    m = F.coalesce(F.max(id_col), F.lit(0).cast("bigint"))
    if high_water is not None:
        m = F.greatest(m, F.lit(int(high_water)).cast("bigint"))
    return df.select(m).scalar()


def insert_burst(tickets: DataFrame, as_of, dept: int = 2, user: int = 10, n: int = 200,
                 title: str = "POC Insert", body_chars: int = 2000,
                 high_water: int | None = None) -> DataFrame:
    """Append ``n`` Open, priority-3 tickets stamped ``as_of`` with ids above the highest.

    ``high_water`` is the highest id ever handed out, for tables whose top row
    has been deleted since; identity values are never reused.
    """
    spark = tickets.sparkSession
    m = _max_id(tickets, "ticket_id", high_water)
    now = ts_lit(as_of)
    new = spark.range(1, int(n) + 1).select(
        (F.col("id") + m).alias("ticket_id"),
        F.lit(int(dept)).cast("bigint").alias("department_id"),
        F.lit(int(user)).cast("bigint").alias("user_id"),
        F.lit("Open").alias("status"),
        F.lit(3).cast("int").alias("priority"),
        now.alias("created_at"),
        now.alias("updated_at"),
        F.lit(title).alias("title"),
        F.repeat(F.lit("x"), int(body_chars)).alias("body"),
    )
    return tickets.select(*TICKET_COLUMNS).unionByName(new)


def _pick_lowest_ids(qualifying: DataFrame, limit: int) -> DataFrame:
    return (qualifying.select("ticket_id").orderBy("ticket_id").limit(int(limit))
            .withColumn("_picked", F.lit(True)))


def update_burst(tickets: DataFrame, as_of, dept: int = 2, days: int = 60,
                 limit: int = 500) -> DataFrame:
    """Flip up to ``limit`` recent tickets of a department, lowest ids first.

    Qualifying tickets have created_at strictly after ``as_of - days``. Status
    exactly Open becomes In Progress and every other status, null included,
    becomes Open; updated_at becomes ``as_of``.
    """
    qualifying = tickets.filter((F.col("department_id") == dept)
                                & (F.col("created_at") > days_before(as_of, days)))
    picked = _pick_lowest_ids(qualifying, limit)
    hit = F.coalesce(F.col("_picked"), F.lit(False))
    flipped = F.when(F.col("status") == "Open", F.lit("In Progress")).otherwise(F.lit("Open"))
    return (tickets.join(picked, "ticket_id", "left")
            .withColumn("status", F.when(hit, flipped).otherwise(F.col("status")))
            .withColumn("updated_at", F.when(hit, ts_lit(as_of)).otherwise(F.col("updated_at")))
            .select(*TICKET_COLUMNS))


def delete_burst(tickets: DataFrame, as_of, days: int = 180, limit: int = 50) -> DataFrame:
    """Remove up to ``limit`` Closed tickets created strictly before ``as_of - days``, lowest ids first."""
    qualifying = tickets.filter((F.col("status") == "Closed")
                                & (F.col("created_at") < days_before(as_of, days)))
    picked = _pick_lowest_ids(qualifying, limit)
    return tickets.join(picked, "ticket_id", "left_anti").select(*TICKET_COLUMNS)


def write_cycle(tickets: DataFrame, as_of) -> DataFrame:
    """One write workload cycle: insert, then update, then delete, each seeing the last result."""
    return (tickets
            .transform(lambda t: insert_burst(t, as_of))
            .transform(lambda t: update_burst(t, as_of))
            .transform(lambda t: delete_burst(t, as_of)))


def assign_identity(new_rows: DataFrame, existing: DataFrame, id_col: str = "ticket_id",
                    order_by=("created_at", "source_id"), high_water: int | None = None) -> DataFrame:
    """Number ``new_rows`` upward from the highest existing id, in ``order_by`` order.

    The rows are range-partitioned on the order and sorted within partitions;
    each partition's row count gives it an offset, and the offsets (one row per
    partition) are broadcast back. No step gathers the rows in one task, and
    the checkpoint keeps the numbering stable if a task is retried.
    """
    order = list(order_by)
    m = _max_id(existing, id_col, high_water)
    parts = int(new_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = (new_rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    ranked = checkpointed(ranked.withColumn(
        "_local", F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("bigint")).drop("_n")
    return (ranked.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, m + F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_seq", "_local", "_offset"))


def merge_ticket_changes(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of ticket rows into the current state: the latest updated_at wins.

    Taking the greatest version is commutative and idempotent, so batches may
    arrive in any order or more than once.
    """
    return current_tickets(current.select(*TICKET_COLUMNS).unionByName(batch.select(*TICKET_COLUMNS)))


def newer_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The tickets of a batch that ``current`` lacks or holds in an older version, each once."""
    known = current.select("ticket_id", F.col("updated_at").alias("_known"))
    return (current_tickets(batch.select(*TICKET_COLUMNS)).join(known, "ticket_id", "left")
            .filter(F.col("_known").isNull() | (F.col("_known") < F.col("updated_at"))).select(*TICKET_COLUMNS))


def covering_copy(df: DataFrame, keys, includes, primary_key) -> DataFrame:
    """A narrow copy holding an index's keys, includes and primary key, clustered by the keys.

    ``keys`` is a list of ``(name, descending)``. Rows are ordered by the keys
    in their directions and then by the primary key, as the host orders index
    rows. Every ordering tuple is then unique, so range partitioning can split
    even a key value that holds most of the rows over many tasks, and each
    file is sorted in index order.
    """
    names = []
    for c in [k for k, _ in keys] + list(includes) + [primary_key]:
        if c not in names:
            names.append(c)
    order = [F.col(k).desc() if d else F.col(k).asc() for k, d in keys]
    if primary_key not in [k for k, _ in keys]:
        order.append(F.col(primary_key).asc())
    return df.select(*names).repartitionByRange(*order).sortWithinPartitions(*order)
