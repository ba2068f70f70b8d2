"""Pages offered to readers; all events are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from martkit.plans.reading_circles import first_unread, recommend_pages_to_readers
from martkit.plans.topic_readers import CUTOFF
from martkit.sources.tables import ACCOUNTS, WEB_EVENTS

END = int(CUTOFF.timestamp())


def offers(spark, reads, owners, k=5):
    """Offers for ``(user_id, page_id, epoch_s)`` reads, as ``{user: [(page, read after), ...]}``."""
    at = dt.datetime(2024, 1, 1)
    rows = [(i, user, epoch, "visit", page, None, None, at) for i, (user, page, epoch) in enumerate(reads)]
    accounts = spark.createDataFrame([(user, user, None, None, None) for user in owners], ACCOUNTS)
    found = defaultdict(list)
    got = recommend_pages_to_readers(accounts, spark.createDataFrame(rows, WEB_EVENTS), k).collect()
    for row in sorted(got, key=lambda r: (r["user_id"], r["rank"])):
        found[row["user_id"]].append((row["page_id"], row["read_after"]))
        assert row["rank"] == len(found[row["user_id"]])
    return dict(found)


def test_first_unread_places(spark):
    rng = random.Random(3)
    read = {user: set(rng.sample(range(1, 31), rng.choice((0, 1, 15, 27, 30)))) for user in range(40)}
    reads = spark.createDataFrame([(u, p) for u, places in read.items() for p in places], "user_id long, place long")
    readers = spark.createDataFrame([(u, 30) for u in read], "user_id long, size long")
    expected = [(u, i, p) for u in read for i, p in enumerate([p for p in range(1, 31) if p not in read[u]][:4], 1)]
    assert sorted(map(tuple, first_unread(reads, readers, 4).collect())) == sorted(expected)


def test_readers_of_one_circle_get_its_most_visited_pages(spark):
    reads = [(1, 10, 0), (2, 10, 0), (3, 10, 0), (1, 20, 0), (2, 20, 0), (3, 30, 0), (1, 40, 0), (1, 40, 5)]
    later = [(3, 20, END), (2, 30, END - 1), (3, 50, END), (9, 10, END), (2, None, 0)]
    assert offers(spark, reads + later, [2, 3, 9], k=2) == {2: [(40, False)], 3: [(20, True), (40, False)]}


def test_audiences_with_nothing_in_common_get_their_own_pages(spark):
    rng, reads = random.Random(4), []
    for user in range(1200):
        group = user // 100
        for page in rng.sample(range(50), rng.randint(10, 40)):
            reads.append((user, 50 * group + page, 0))
    reads += [(5000, page, 0) for page in range(600)]  # one visitor who reads everything
    got = offers(spark, reads, range(1200))
    assert len(got) == 1200 and all(len(pages) == 5 for pages in got.values())
    own = sum(page // 50 == user // 100 for user, pages in got.items() for page, _ in pages)
    assert own >= 0.9 * 6000
    read = {(user, page) for user, page, _ in reads}
    assert not any((user, page) in read for user, pages in got.items() for page, _ in pages)


def test_later_events_change_no_offer(spark):
    rng = random.Random(5)
    reads = [(rng.randrange(40), int(30 * rng.random() ** 2), 0) for _ in range(300)]
    later = [(rng.randrange(60), rng.randrange(40), END + 1) for _ in range(300)]
    plain, followed = offers(spark, reads, range(40)), offers(spark, reads + later, range(60))
    assert {u: [p for p, _ in pages] for u, pages in followed.items()} == {
        u: [p for p, _ in pages] for u, pages in plain.items()
    }


def test_no_readers(spark):
    assert offers(spark, [(1, None, 0)], [1]) == {}
    assert offers(spark, [(1, 5, 0)], [1]) == {}
