"""Session files read as a stream: archiving, restarts, and the outage monitor, on files made up here."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelhouse.plans import loads
from reelhouse.sources.store import TableStore
from reelhouse.streaming import jobs as streaming

HEADER = "movie_title,user_email,size_mb,start_at,end_at\n"


def _land(root: Path, name: str, *rows: str) -> None:
    file = root / "inbox/streams/20211225" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(HEADER + "".join(row + "\n" for row in rows))


def _session(title: str, email: str, start: int, end: int) -> str:
    return f"{title},{email},1.5,2021-12-25T{start:02}:00:00Z,2021-12-25T{end:02}:00:00Z"


def _files(folder: Path) -> set[str]:
    return {path.name for path in folder.rglob("*.csv")}


def test_no_processed_file_stays_in_the_inbox(spark, scratch):
    root = Path(scratch)
    store = loads.open_store(spark, f"{scratch}/store")
    store.commit(replace={"users": spark.createDataFrame([("A", "B", "a@x")], "first_name string, last_name string, email string")})

    def run():
        streaming.run_until_idle(streaming.ingest_sessions(spark, scratch, store, f"{scratch}/checkpoint", files_per_trigger=1))

    _land(root, "one.csv", _session("Dune", "a@x", 8, 9))
    _land(root, "bad.csv", _session("Dune", "a@x", 8, 9), _session("Dune", "stranger@x", 8, 9))
    run()
    _land(root, "two.csv", _session("Dune", "", 8, 9))
    # The third file landed after the run: it is not recorded, so it stays.
    streaming.archive_ingested(spark, scratch, store)
    assert _files(root / "inbox") == {"two.csv"} and _files(root / "archive") == {"one.csv"} and _files(root / "refused") == {"bad.csv"}
    run()
    streaming.archive_ingested(spark, scratch, store)
    assert _files(root / "inbox") == set() and _files(root / "archive") == {"one.csv", "two.csv"}
    assert store.read("streams").count() == 2


def test_outage_monitor_counts_known_viewers_of_the_title(spark, scratch):
    root, store = Path(scratch), TableStore(spark, f"{scratch}/store", {})
    users = spark.createDataFrame([("a@x",), ("b@x",), ("c@x",)], "email string")

    def counts():
        query = streaming.outage_monitor(spark, scratch, users, store, f"{scratch}/checkpoint", "Dune", "2021-12-25 07:00:00", "2021-12-25 12:00:00")
        streaming.run_until_idle(query)
        return tuple(store.read("outage_monitor").select("users", "sessions").first())

    _land(root, "one.csv", _session("Dune", "a@x", 6, 8), _session("Dune", "a@x", 11, 13), _session("Dune", "b@x", 5, 7), _session("Solo", "b@x", 8, 9))
    assert counts() == (1, 2)
    _land(root, "two.csv", _session("Dune", "c@x", 6, 13), _session("Dune", "stranger@x", 8, 9), _session("Dune", "a@x", 8, 9), _session("Dune", "b@x", 12, 13))
    assert counts() == (2, 5)


def test_a_backlog_of_small_files_is_one_micro_batch(spark, scratch):
    root, store = Path(scratch), TableStore(spark, f"{scratch}/store", {})
    for number in range(25):
        _land(root, f"{number}.csv", _session("Dune", "a@x", 8, 9))
    streaming.run_until_idle(streaming.hourly_watch_time(spark, scratch, store, f"{scratch}/checkpoint"))
    assert store.state()["seq"] == 1
    assert [row.sessions for row in store.read("hourly_watch_time").collect()] == [25]


BACKLOG_JOBS = {
    "daily_active_users": streaming.daily_active_users,
    "outage_monitor": lambda spark, root, store, checkpoint: streaming.outage_monitor(
        spark, root, spark.createDataFrame([("a@x",)], "email string"), store, checkpoint, "Dune", "2021-12-25 07:00:00", "2021-12-25 12:00:00"
    ),
    "title_running_counts": streaming.title_running_counts,
}


@pytest.mark.parametrize("name", BACKLOG_JOBS)
def test_viewers_of_a_backlog_are_counted_in_one_micro_batch(spark, scratch, name):
    store = TableStore(spark, f"{scratch}/store", {})
    for number in range(25):
        _land(Path(scratch), f"{number}.csv", _session("Dune", "a@x", 8, 9))
    streaming.run_until_idle(BACKLOG_JOBS[name](spark, scratch, store, f"{scratch}/checkpoint"))
    assert store.state()["seq"] == 1
    assert [(row.sessions, row.users) for row in store.read(name).collect()] == [(25, 1)]


def _read(query) -> int:
    streaming.run_until_idle(query)
    return sum(progress["numInputRows"] for progress in query.recentProgress)


def test_landed_sessions_are_parsed_once(spark, scratch):
    store = loads.open_store(spark, f"{scratch}/store")
    store.commit(replace={"users": spark.createDataFrame([("A", "B", "a@x")], "first_name string, last_name string, email string")})
    _land(Path(scratch), "one.csv", *[_session("Dune", "a@x", hour, hour + 1) for hour in range(9)])
    assert _read(streaming.ingest_sessions(spark, scratch, store, f"{scratch}/checkpoint")) == 9
    assert store.read("streams").count() == 9


def test_state_is_kept_in_a_bounded_number_of_partitions(spark, scratch):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, streaming.STATE_PARTITIONS + 12)
    try:
        _land(Path(scratch), "one.csv", _session("Dune", "a@x", 8, 9))
        query = streaming.session_dedup(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint")
        streaming.run_until_idle(query)
        states = [state["numShufflePartitions"] for progress in query.recentProgress for state in progress["stateOperators"]]
        assert states and set(states) == {streaming.STATE_PARTITIONS}
        assert spark.conf.get(key) == str(streaming.STATE_PARTITIONS + 12)
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("name", BACKLOG_JOBS)
def test_counting_sessions_and_viewers_reads_files_once(spark, scratch, name):
    store = TableStore(spark, f"{scratch}/store", {})
    _land(Path(scratch), "one.csv", *[_session("Dune", "a@x", 8, 9)] * 7, _session("Dune", "", 8, 9))
    assert _read(BACKLOG_JOBS[name](spark, scratch, store, f"{scratch}/checkpoint")) == 8
    assert [(row.sessions, row.users) for row in store.read(name).collect()] == [(8, 1)]


def test_outage_monitor_reads_files_once_beside_stored_users(spark, scratch):
    spark.createDataFrame([("a@x",), ("b@x",)], "email string").write.parquet(f"{scratch}/users")
    store, users = TableStore(spark, f"{scratch}/store", {}), spark.read.parquet(f"{scratch}/users")
    _land(Path(scratch), "one.csv", *[_session("Dune", email, 8, 9) for email in ("a@x", "b@x", "stranger@x")])
    query = streaming.outage_monitor(spark, scratch, users, store, f"{scratch}/checkpoint", "Dune", "2021-12-25 07:00:00", "2021-12-25 12:00:00")
    assert _read(query) == 3
    assert [(row.sessions, row.users) for row in store.read("outage_monitor").collect()] == [(3, 2)]
