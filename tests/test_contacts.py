"""Groups of people linked by chat messages, and messages restored from backups."""

import datetime as dt

from eventide.plans import messages as M


def _groups(links):
    """Group of every person, found one link at a time."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        for person in merged:
            group[person] = merged
    return {person: (min(g, key=str.encode), len(g)) for person, g in group.items()}


def _chat(spark, rows):
    return spark.createDataFrame(rows, "sender string, recipient string, sent_at timestamp_ntz, reason string, value binary")


def test_groups_follow_chains_within_a_day(spark):
    day, later = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2)
    names = [f"p{k * 37 % 60:02d}" for k in range(60)]
    # Made-up senders and recipients.
    rows = [(a, b, day, None, None) for a, b in zip(names, names[1:])]
    rows += [("P01", "P01", day, None, None), ("p00", "é", later, None, None), (None, "p01", later, None, None),
             ("x", None, later, None, None), ("x", "p00", None, None, None), ("x", "p00", later, "malformed JSON", None)]
    got = {(r.day.day, r.person): (r.group_id, r.group_size) for r in M.contact_groups(_chat(spark, rows)).collect()}
    assert got == {(1, n): ("p00", 60) for n in names} | {(1, "P01"): ("P01", 1), (2, "p00"): ("p00", 2), (2, "é"): ("p00", 2)}
    assert M.contact_groups(_chat(spark, [])).collect() == []


def test_backups_restore_their_messages(spark):
    at = [dt.datetime(2024, 3, 1, 8, 5), dt.datetime(2024, 3, 1, 8, 5, 7), dt.datetime(2024, 3, 1, 8, 5, 7, 123457), dt.datetime(2024, 3, 1, 8, 5, 0, 1)]
    # Made-up chat turns.
    sent = [("a", None, at[0], " Tab\t\"quoted\" é😀 "), (None, "b", at[1], None), ("a", "b", at[2], ""), ("a", "b", at[2], ""), ("c", "C", at[3], "x\ny")]
    backups = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1), sent, dt.datetime(2024, 3, 2), "one")],
        "window_start timestamp, messages array<struct<sender string, recipient string, sent_at timestamp_ntz, message string>>,"
        "backup_timestamp timestamp_ntz, uuid string",
    )
    published = M.backup_json(backups).select("value")
    got = sorted(tuple(r) for r in M.restore_backups(published.unionByName(published)).collect())
    assert [r[1] for r in got] == [1, 2, 3, 4, 5]
    assert [r[2:] for r in got] == sent and {r[0] for r in got} == {dt.date(2024, 3, 1)}
