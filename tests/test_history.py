"""The vendor's books night by night: late, repeated and refused nights, worked by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from reelhouse.plans import catalog, history, loads


def _night(day: int) -> dt.date:
    return dt.date(2021, 12, day)


# (pages by name) of each night; every book has the same author and publisher.
NIGHTS = {
    26: {"A": 100, "B": 200, "C": 300},
    27: {"A": 110, "B": 200},
    28: {"A": 110, "C": 300, "D": None},
    29: {"A": 100, "B": 200, "C": 300, "D": None},
}
VERSIONS = {
    ("A", 100, 26, 27, "changed"), ("A", 110, 27, 29, "changed"), ("A", 100, 29, None, None),
    ("B", 200, 26, 28, "deleted"), ("B", 200, 29, None, None),
    ("C", 300, 26, 27, "deleted"), ("C", 300, 28, None, None), ("D", None, 28, None, None),
}


def _books(spark, days, extra=()):
    rows = [(_night(day), name, pages, "Author", "House") for day in days for name, pages in NIGHTS[day].items()]
    return spark.createDataFrame([*rows, *extra], "drop_date date, name string, pages int, author string, publisher string")


def _versions(store):
    rows = history.book_history(store).collect()
    return sorted((r.name, r.pages or 0, r.valid_from.day, r.valid_to and r.valid_to.day, r.ended_by) for r in rows)


WANTED = sorted((name, pages or 0, a, b, how) for name, pages, a, b, how in VERSIONS)


@pytest.mark.parametrize("deliveries", [[[26, 27, 28, 29]], [[26], [27], [27], [28, 29]], [[26, 29], [27, 28], [26]], [[29], [28], [27], [26]], [[27, 28], [29], [26]]])
def test_versions_do_not_depend_on_the_order_of_nights(spark, scratch, deliveries):
    store = history.open_history(spark, f"{scratch}/history")
    for days in deliveries:
        history.add_nights(_books(spark, days), store)
    assert _versions(store) == WANTED
    assert history.refused_snapshots(store).count() == 0


def test_every_applied_night_can_be_rebuilt_and_bad_nights_are_refused(spark, scratch):
    store = history.open_history(spark, f"{scratch}/history")
    bad = [(_night(28), "A", 5, "Author", "House"), (_night(30), None, 5, "Author", "House")]
    history.add_nights(_books(spark, [26, 27, 28, 29], bad), store)
    assert {r.night.day for r in history.refused_snapshots(store).collect()} == {28, 30}
    assert ("B", 200, 29, None, None) not in _versions(store)  # 28 never happened, so B was there all the time
    history.add_nights(_books(spark, [28]), store)
    assert {r.night.day for r in history.refused_snapshots(store).collect()} == {30}
    versions = _versions(store)
    assert versions == WANTED
    for day, books in NIGHTS.items():
        holding = {name: pages for name, pages, start, end, _ in versions if start <= day and (end is None or end > day)}
        assert holding == {name: pages or 0 for name, pages in books.items()}


def _table(store, name="books"):
    return {r.name: r.pages for r in store.read(name).collect()}


def test_late_and_repeated_nights_change_no_newer_book(spark, scratch):
    for number, order in enumerate(itertools.permutations([26, 27, 28])):
        store = loads.open_store(spark, f"{scratch}/store{number}")
        for day in order:
            catalog.apply_book_snapshots(_books(spark, [day]), store)
        # Deleted books stay: B was last listed on the 27th.
        assert _table(store) == {"A": 110, "B": 200, "C": 300, "D": None}
        assert catalog.apply_book_snapshots(_books(spark, [26, 27, 28]), store).count() == 0
        if number == 2:
            break
    changed = catalog.apply_book_snapshots(_books(spark, [28, 29]), store).collect()
    assert [(r.name, r.pages, r.change) for r in changed] == [("A", 100, "changed")]


def test_late_nights_change_no_newer_author(spark, scratch):
    schema = "drop_date date, metadata struct<name:string,birth_date:string,died_at:string>, nationalities array<struct<id:string,label:string,slug:string>>"
    old = (_night(27), ("Ann", "1950", None), [("1", "Danes", "danes")])
    new = (_night(28), ("Ann", "1951", None), [("2", "Swedes", "swedes")])
    store = loads.open_store(spark, f"{scratch}/store")
    assert catalog.apply_author_snapshots(spark.createDataFrame([new], schema), store).count() == 1
    for rows in ([old], [new], [old, new]):
        assert catalog.apply_author_snapshots(spark.createDataFrame(rows, schema), store).count() == 0
    assert store.read("authors").first().birth_date == "1951"
    assert [r.label for r in store.read("nationalities").collect()] == ["Swedes"]
