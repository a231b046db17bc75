"""Reports on openings of the dashboard and on rivals in a search, against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from helpers import raw_pages, rows, sorted_rows
from rankscope import schemas
from rankscope.plans.history import brand_duels, rank_shifts
from rankscope.plans.openings import dashboard_quartiles, shelf_at_opening

START = dt.datetime(2025, 3, 1, 0, 0, 2)
HOUR = dt.timedelta(hours=1)


def made_up_history(seed=1, size=900):
    chance = random.Random(seed)
    found = []
    for _ in range(size):
        row = [
            chance.choice("mn"), chance.choice(["A", "a", "B", "C "]), chance.randint(1, 9), chance.choice([-1, 5, 7, 900, None]),
            START + HOUR * chance.randrange(0, 120, 7), chance.choice("pq"), chance.choice("XYZ"),
        ]
        if chance.random() < 0.1:
            row[chance.randrange(7)] = None
        found += [tuple(row)] * chance.choice([1, 1, 1, 2])
    return found


@pytest.fixture(scope="module")
def history():
    return made_up_history()


@pytest.fixture(scope="module")
def positions(spark, history):
    return spark.createDataFrame(history, schemas.POSITIONS)


VIEWS = [
    (START - HOUR * 9, None, None, None),
    (START + HOUR * 4, None, None, []),
    # 22:30 in UTC is the next day for the tracker, whose runs of that hour are in sight.
    (dt.datetime(2025, 3, 2, 22, 30), dt.date(2025, 3, 2), None, ["X", "X", "Z "]),
    (START + HOUR * 90, dt.date(2025, 3, 2), dt.date(2025, 3, 3), ["Y", "Z"]),
    (START + HOUR * 95, dt.date(2025, 3, 4), dt.date(2025, 3, 2), None),
    (START + HOUR * 1000, None, dt.date(2025, 3, 3), None),
]


def seen_by(view, history):
    _, first, last, cities = view
    for row in history:
        stamp, city = row[4], row[6]
        if (first or last) and (stamp is None or (first and stamp.date() < first) or (last and stamp.date() > last)):
            continue
        if not cities or city in cities:
            yield row


def test_shelf_at_opening(spark, positions, history):
    wanted = {}
    for view in VIEWS:
        listings = defaultdict(list)
        for name, brand, place, _, stamp, query, city in seen_by(view, history):
            if None not in (name, brand, place, stamp, query, city) and stamp <= view[0] + HOUR * 3:
                listings[city, query].append((stamp, f"{brand} {name}", place))
        for (city, query), cards in listings.items():
            run = max(cards)[0]
            for _, product, place in (c for c in cards if c[0] == run):
                key = (view[0], city, query, product, run)
                wanted[key] = min(place, wanted.get(key, 99))
    found = shelf_at_opening(positions, spark.createDataFrame(VIEWS, schemas.DASHBOARD_VIEWS))
    assert rows(found) == sorted_rows([(*key, place) for key, place in wanted.items()])


@pytest.mark.parametrize("size", [900, 12_000])
def test_quartiles_lie_within_a_hundredth(spark, size):
    history = made_up_history(2, size)
    views = spark.createDataFrame(VIEWS, schemas.DASHBOARD_VIEWS)
    found = {(r[0], r[1]): r[2:] for r in dashboard_quartiles(spark.createDataFrame(history, schemas.POSITIONS), views).collect()}
    groups = defaultdict(list)
    for view in VIEWS:
        for row in seen_by(view, history):
            groups[view[0], row[1]].append(row)
    assert set(found) == set(groups)
    for key, members in groups.items():
        assert found[key][0] == len(members)
        for column, quartiles in ((3, found[key][1:4]), (2, found[key][4:7])):
            values = [m[column] for m in members if m[column] is not None]
            for p, v in zip((0.25, 0.5, 0.75), quartiles):
                assert v in values if values else v is None
                if values:
                    assert sum(x < v for x in values) <= (p + 0.01) * len(values)
                    assert sum(x <= v for x in values) >= (p - 0.01) * len(values)


def test_brand_duels(positions, history):
    places = defaultdict(dict)
    for _, brand, place, _, stamp, query, city in history:
        if None not in (brand, place, stamp, query, city):
            shown = places[stamp, city, query]
            shown[brand] = min(place, shown.get(brand, 99))
    wanted = defaultdict(lambda: [0, 0, 0])
    for (_, _, query), shown in places.items():
        for a in shown:
            for b in shown:
                if a < b:
                    duel = wanted[query, a, b]
                    duel[0] += 1
                    duel[1] += shown[a] < shown[b]
                    duel[2] += shown[b] < shown[a]
    assert rows(brand_duels(positions)) == sorted_rows([(*key, *duel) for key, duel in wanted.items()])


def test_rank_shifts(positions, history):
    def spread(values):
        mean = Fraction(sum(values), len(values))
        return sum((v - mean) ** 2 for v in values)

    groups = defaultdict(list)
    for name, brand, place, _, stamp, query, city in history:
        if None not in (name, brand, place, stamp, query, city):
            groups[f"{brand} {name}", query, city].append((stamp.date(), place))
    wanted = []
    for key, placed in groups.items():
        splits = []
        for day in sorted({d for d, _ in placed})[1:]:
            before, after = [p for d, p in placed if d < day], [p for d, p in placed if d >= day]
            splits.append((spread(before) + spread(after), day, Fraction(sum(before), len(before)), Fraction(sum(after), len(after))))
        if splits and min(splits)[2] != min(splits)[3]:
            left, day, before, after = min(splits)
            wanted.append((*key, day, float(before), float(after), float(1 - left / spread([p for _, p in placed]))))
    assert wanted and rows(rank_shifts(positions)) == sorted_rows(wanted)
