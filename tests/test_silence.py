"""Alerts for silent locations, on pickups made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from tripstats.streaming.silence import ALERT, PICKUP, clock_row, follow_silence

START, DAY = dt.datetime(2019, 5, 1), dt.timedelta(days=1)


def alerts_of(spark, pickups: list[tuple], cuts: list[int], until: dt.datetime) -> list[tuple]:
    """Alerts after the feed came in pieces, the stream being stopped between them."""
    root = tempfile.mkdtemp(prefix="tripstats-silence-")
    for low, high in zip([0, *cuts], [*cuts, len(pickups)], strict=True):
        spark.createDataFrame(pickups[low:high], PICKUP).write.mode("append").parquet(f"{root}/feed")
        follow_silence(spark, f"{root}/feed", f"{root}/alerts", f"{root}/checkpoint")
    clock_row(spark, str(until)).write.mode("append").parquet(f"{root}/feed")
    for _ in range(2):  # a start without new rows changes nothing
        follow_silence(spark, f"{root}/feed", f"{root}/alerts", f"{root}/checkpoint")
    return sorted(map(tuple, spark.read.schema(ALERT).parquet(f"{root}/alerts/batch_id=*").collect()))


def test_one_alert_for_each_silence_wherever_the_feed_is_cut(spark):
    r = random.Random(4)
    pickups = [(r.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(hours=r.randrange(900))) for _ in range(150)]
    pickups += [(9, START), (9, START + DAY), (9, START + 2 * DAY - dt.timedelta(microseconds=1)), (8, START + 40 * DAY)]
    pickups = sorted(pickups + pickups[:30], key=lambda p: p[1])
    until = START + 41 * DAY
    want = set()
    for place in {1, 2, 3, 8, 9}:
        times = sorted({t for p, t in pickups if p == place})
        want |= {(place, t, t + DAY) for t, later in zip(times, [*times[1:], dt.datetime.max], strict=True) if later - t >= DAY and t + DAY <= until}
    assert (8, START + 40 * DAY, until) in want and (9, START, START + DAY) in want
    assert alerts_of(spark, pickups, [60, 61, 140], until) == sorted(want)


def test_alert_is_raised_while_the_location_stays_silent(spark):
    pickups = [(1, START), (2, START + dt.timedelta(hours=23)), (2, START + dt.timedelta(hours=30))]
    assert alerts_of(spark, pickups, [], START + dt.timedelta(hours=31)) == [(1, START, START + DAY)]
