"""Sign-ups and profile edits in one order, compared with a plain walk. All rows are made up."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from souk.operators.accounts import replay_profiles, sign_ups

FIELDS = ["user_name", "email", "biography"]


def _world(rng, w, first_seq):
    """A few accounts of one closed circle and what they ask for; a third of all wishes are for one address."""
    users = {f"u{w}-{i}": [f"name{w}-{i}", f"{i}@{w}", None] for i in range(5)}
    addresses = [f"{i}@{w}" for i in range(8)]
    events = []
    for seq in range(first_seq, first_seq + 12):
        email = addresses[0] if rng.random() < 0.33 else rng.choice(addresses)
        if rng.random() < 0.3:
            events.append((seq, None, "/auth/register", "POST", {"email": email, "username": f"new{seq}"}))
            continue
        body = {k: v for k, v in {"email": email, "user_name": rng.choice([f"name{w}-{i}" for i in range(7)]),
                                  "biography": rng.choice(["x", None])}.items() if rng.random() < 0.5}
        if rng.random() < 0.05:
            body["email"] = None
        events.append((seq, rng.choice(sorted(users)), "/profile", "PATCH", body))
    return users, events


def _walk(users, events, on_reviews):
    now, touched, joined = {u: dict(zip(FIELDS, v)) for u, v in users.items()}, set(), set()
    for seq, user, _, method, body in sorted(events, key=lambda e: e[0]):
        held = {a["email"] for u, a in now.items() if u != user}
        if "email" in body and (body["email"] is None or body["email"] in held):
            continue
        if method == "POST":
            now[seq] = {"user_name": body["username"], "email": body["email"], "biography": None}
            joined.add((body["username"], body["email"]))
            continue
        new = {k: v for k, v in body.items() if v != now[user][k]}
        if "user_name" in new and now[user]["user_name"] in on_reviews:
            continue
        if new:
            now[user].update(new)
            touched.add(user)
    edited = {(u, *(now[u][f] for f in FIELDS), tuple(sorted(f for f, old in zip(FIELDS, users[u]) if now[u][f] != old)))
              for u in touched}
    return edited, joined


def test_random_requests_equal_walk(spark):
    rng = random.Random(5)
    users, events, edited, joined = {}, [], set(), set()
    on_reviews = {f"name{w}-{i}" for w in range(150) for i in (1, 5)}
    for w in range(150):
        some, asked = _world(rng, w, 100 * w)
        one, two = _walk(some, asked, on_reviews)
        users, events, edited, joined = users | some, events + asked, edited | one, joined | two
    people = spark.createDataFrame([(u, *v) for u, v in users.items()], "user_id string, user_name string, email string, biography string")
    reviews = spark.createDataFrame([(n,) for n in on_reviews], "user_name string")
    at = F.lit("2024-01-01").cast("timestamp")
    log = spark.createDataFrame([(*e[:4], json.dumps(e[4])) for e in events],
                                "seq long, user_id string, route string, method string, body string").select(
        F.concat(F.lit("r"), "seq").alias("request_id"), "seq", at.alias("ts"), at.alias("logged_at"), "user_id", "method", "route",
        F.lit(None).cast("string").alias("path_id"), "body")
    rows = replay_profiles(log, people, reviews, sign_ups(log).filter("reason is null")).collect()
    assert {(r.user_id, r.user_name, r.email, r.biography, tuple(r.changed)) for r in rows if r.changed is not None} == edited
    assert {(r.user_name, r.email) for r in rows if r.changed is None} == joined
    assert len(edited) > 100 and len(joined) > 100
