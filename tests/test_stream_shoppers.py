"""Visits, credited purchases and resends in streams, against plain Python."""

import datetime as dt
import random

import pytest

from tests.conftest import T0, land_files
from trendwise.sources.tables import TOPIC_SCHEMA
from trendwise.streaming.deduplication import DeduplicatedIngestStream
from trendwise.streaming.shoppers import PurchaseAttributionStream, SessionStream

UTC = dt.timezone.utc


def made_up_files(seed: int, files: int = 9) -> list[list[tuple]]:
    """Events (user, item, behaviour, time) of some files, a fifth of them late, some by hours."""
    rng = random.Random(seed)
    out = []
    for seq in range(files):
        now = T0 + 2000 * seq
        out.append([(rng.randrange(4), rng.randrange(3), rng.choice(["pv", "pv", "buy", "cart", "PV"]),
                     now + rng.randrange(0, 2000, 100) - rng.choice([0, 0, 0, 0, 1800, 9000])) for _ in range(12)])
    return out


def run(job, landing: str, files: list[list[tuple]]):
    """Land the files in three parts, stopping the job after each, then close the input."""
    lines = [[f"{user},{item},1,{behavior},{at}" for user, item, behavior, at in rows] + ["bad"] for rows in files]
    for start in range(0, len(lines), 3):
        land_files(landing, lines[start:start + 3], start=start)
        job.run_available()
    job.close_input()
    assert job.rejects().count() == len(files)


def horizons(files: list[list[tuple]], delay: int) -> list[float]:
    """Per file, the time up to which events are late: by the files before the last one."""
    newest = [max(row[3] for row in rows) for rows in files]
    return [max(newest[:k - 1]) - delay if k > 1 else float("-inf") for k in range(len(files))]


def visits_of(events: list[tuple], gap: int) -> list[list[tuple]]:
    visits: list[list[tuple]] = []
    for event in sorted(events, key=lambda e: e[3]):
        if visits and event[3] - visits[-1][-1][3] <= gap:
            visits[-1].append(event)
        else:
            visits.append([event])
    return visits


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_are_published_once_they_end(spark, scratch, seed):
    files, gap, delay = made_up_files(seed), 700, 1000
    expected, held = [], {user: [] for user in range(4)}
    for rows, late in [*zip(files, horizons(files, delay)), ([], float("inf"))]:
        for user, events in held.items():
            visits = visits_of(events, gap)
            expected += [v for v in visits if v[-1][3] < late - gap]
            held[user] = [e for v in visits if v[-1][3] >= late - gap for e in v]
        for event in rows:
            if event[3] >= late - gap:
                held[event[0]].append(event)
    job = SessionStream(spark, f"{scratch}/landing", f"{scratch}/job", gap_s=gap, delay=f"{delay} seconds", state_partitions=2)
    run(job, f"{scratch}/landing", files)
    found = sorted((r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.events, r.views, r.items, r.buys)
                   for r in job.sessions().collect())
    assert found == sorted((v[0][0], v[0][3], v[-1][3], len(v), sum(e[2] == "pv" for e in v),
                            len({e[1] for e in v if e[2] == "pv"}), sum(e[2] == "buy" for e in v)) for v in expected)
    assert sum(row[3] for row in found) < sum(map(len, files))      # some events are too late


@pytest.mark.parametrize("seed", [3, 4])
def test_purchases_are_credited_to_the_last_view(spark, scratch, seed):
    files, delay, reach = made_up_files(seed), 2000, 3000
    kept = [(seq, line + 1, *event) for seq, (rows, late) in enumerate(zip(files, horizons(files, delay)))
            for line, event in enumerate(rows) if event[3] > late]
    expected = []
    for seq, line, user, item, behavior, at in kept:
        if behavior == "buy":
            views = [e[5] for e in kept if e[2:5] == (user, item, "pv") and at - reach <= e[5] <= at]
            expected.append((f"f{seq:04d}.csv", line, user, item, at, max(views, default=0)))
    job = PurchaseAttributionStream(spark, f"{scratch}/landing", f"{scratch}/job", delay=f"{delay} seconds",
                                    reach=f"{reach} seconds", state_partitions=2)
    run(job, f"{scratch}/landing", files)
    found = sorted((r.file_name, r.line_no, r.user_id, r.item_id, r.bought_at.timestamp(), r.viewed_at.timestamp() if r.viewed_at else 0)
                   for r in job.purchases().collect())
    assert found == sorted(expected)
    assert {row[5] > 0 for row in found} == {True, False}


def batches_for_waiting_files(job, landing: str) -> int:
    """Micro-batches that a job needs for nine files that landed before it started."""
    land_files(landing, [[f"{user},{item},1,{behavior},{at}" for user, item, behavior, at in rows] for rows in made_up_files(5)])
    job.run_available()
    return job.tables._commit_log().count()


def test_visits_of_waiting_files_take_one_micro_batch(spark, scratch):
    assert batches_for_waiting_files(SessionStream(spark, f"{scratch}/landing", f"{scratch}/job"), f"{scratch}/landing") == 1


def test_purchases_of_waiting_files_take_one_micro_batch(spark, scratch):
    assert batches_for_waiting_files(PurchaseAttributionStream(spark, f"{scratch}/landing", f"{scratch}/job"), f"{scratch}/landing") == 1


@pytest.mark.parametrize("cuts", [[60], [7, 20, 21, 45, 60]])
def test_resends_count_once(spark, scratch, cuts):
    """Made-up records of two partitions, one of them an hour behind; a resend may itself be sent again."""
    rng = random.Random(8)
    records, clock = [], {0: T0, 1: T0 - 3600}
    for i in range(60):
        partition = rng.randrange(2)
        clock[partition] += rng.choice([0, 60, 240, 600, 601])
        value = rng.choice([f"1,{item},1,pv,{T0}" for item in range(3)] + ["bad", None])
        records.append((rng.choice([None, b"", b"1"]), value and value.encode(), "events", partition, i,
                        dt.datetime.fromtimestamp(clock[partition], UTC), 0))
    fresh = {r[4] for i, r in enumerate(records) if r[1] not in (None, b"bad") and not any(
        e[:4] == r[:4] and (r[5] - e[5]).total_seconds() <= 600 for e in records[:i])}
    landing, start = f"{scratch}/topic", 0
    for cut in cuts:
        spark.createDataFrame(records[start:cut], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        job = DeduplicatedIngestStream(spark, lambda: spark.readStream.schema(TOPIC_SCHEMA).parquet(landing), f"{scratch}/job")
        job.run_available()
        start = cut
    found = [r.offset for r in job.events().collect()]
    assert sorted(found) == sorted(fresh) and len(fresh) < sum(r[1] not in (None, b"bad") for r in records)
    assert job.rejects().count() == sum(r[1] in (None, b"bad") for r in records)
