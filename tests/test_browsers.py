"""Reports on browsers, one of which holds a tenth of all rows, against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

from eventflow.contract import table_schema
from eventflow.operators import browsers, people, shop
from events_fixture import event_row


def test_funnel_takes_steps_in_order(spark):
    draw = random.Random(3)
    steps = browsers.FUNNEL
    rows = []
    for k in range(3000):
        user = 0.5 if k % 10 == 0 else draw.choice([None, *map(float, range(1, 400))])
        rows.append((draw.choice([1, 2, 2, None]), user, draw.choice([None, *range(60)]), draw.choice([*steps, "scroll", "Purchase", None])))
    rows += [(3, 1.0, 1, "purchase")] + [(4, 1.0, 5, s) for s in reversed(steps)]
    table = [event_row(20240101, name, None, user=user, stream_id=stream, event_timestamp=time) for stream, user, time, name in rows]
    seen = defaultdict(list)
    for stream, user, time, name in rows:
        if None not in (stream, user, time) and name in steps:
            seen[stream, user].append((time, steps.index(name)))
    want = Counter()
    for (stream, _), events in seen.items():
        reached = 0
        for _, step in sorted(events):  # steps at one time count in their order
            reached += step == reached
        want.update((stream, k) for k in range(1, reached + 1))
    got = browsers.purchase_funnel(spark.createDataFrame(table, table_schema())).collect()
    assert len(got) == 16 and all(r.event_name == steps[r.step - 1] for r in got)
    assert {(r.stream_id, r.step): r.n_users for r in got if r.n_users} == want


def visit(location=None, referrer=None):
    entries = [{"key": k, "value": {"string_value": v}} for k, v in (("page_location", location), ("page_referrer", referrer)) if v]
    return json.dumps({"event_params": entries})


def test_purchases_go_to_the_last_source_before_them(spark):
    draw = random.Random(9)
    site, day = "https://shop.example/", 86_400_000_000
    seen = {visit(site): None, visit(site, "https://SHOP.example/x"): None, visit(site, "https://News.example:80/x?y"): ("news.example", "referral", None),
            visit(site + "?a=1&utm_source=big+letter&utm_source=z&utm_medium=e%2Fm#utm_source=no"): ("big letter", "e/m", None),
            visit(site + "?utm_source=&utm_medium=m"): None, visit(site + "?utm_campaign=c&utm_source=ad", "https://news.example/"): ("ad", None, "c"), None: None}
    rows = [(0.5 if k % 5 == 0 else draw.choice([None, *map(float, range(1, 60))]), draw.choice([None, *(d * day // 3 for d in range(20))]),
             draw.choice(["purchase", "page_view", None]), draw.choice(list(seen)), draw.choice([None, 2.5])) for k in range(1500)]
    order = lambda s: [(v is not None, v or "") for v in s]
    want = {s: [0, 0.0] for u, t, _, p, _ in rows if (s := seen[p]) and None not in (u, t)}
    for user, time, name, _, value in rows:
        if name == "purchase":
            touches = [(t, seen[p]) for u, t, _, p, _ in rows if seen[p] and None not in (user, time, t) and u == user and t <= time]
            latest = max((t for t, _ in touches), default=None)
            source = min((s for t, s in touches if t == latest), key=order, default=(None,) * 3)
            total = want.setdefault(source, [0, 0.0])
            total[0], total[1] = total[0] + 1, total[1] + (value or 0)
    table = [event_row(20240101, n, p, value=v, user=u, event_timestamp=t) for u, t, n, p, v in rows]
    got = shop.purchase_sources(spark.createDataFrame(table, table_schema())).collect()
    assert {tuple(r[:3]): [r.purchases, r.value_usd] for r in got} == want and len(got) == len(want)


def test_chains_of_customer_ids_join_browsers(spark, scratch):
    draw = random.Random(10)
    rows = [(float(k), f"c{k // 2}") for k in range(60)] + [(float(k + 1), f"c{k // 2}") for k in range(1, 40, 2)]  # one long chain
    rows += [(draw.choice([None, *map(float, range(100, 160))]), draw.choice([None, "", *(f"d{k}" for k in range(30))])) for _ in range(90)]
    person = {u: u for u, _ in rows if u is not None}
    links = [(u, c) for u, c in rows if u is not None and c]
    for _ in range(len(person)):
        for c in {c for _, c in links}:
            group = [u for u, other in links if other == c]
            least = min(person[u] for u in group)
            person |= {u: least for u in group}
    size = Counter(person.values())
    customers = {p: len({c for u, c in links if person[u] == p}) for p in size}
    table = [event_row(20240101, "page_view", None, user=u, user_id=c) for u, c in rows]
    got = people.person_ids(spark.createDataFrame(table, table_schema()), scratch).collect()
    assert {tuple(r) for r in got} == {(u, p, size[p], customers[p]) for u, p in person.items()} and len(got) == len(person)
