"""Generated inputs checked against plain Python definitions."""

from __future__ import annotations

import re
from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import graph, similarity

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ratings_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 9), st.one_of(st.none(), st.integers(-1, 10))),
    min_size=0, max_size=60,
)


@SLOW
@given(rows=ratings_strategy, max_items=st.integers(1, 5))
def test_pair_moments_match_row_level_pairs(spark, rows, max_items):
    expected = {}
    kept = [(u, i, float(r)) for u, i, r in rows if r is not None]
    for u1, i1, x in kept:
        for u2, i2, y in kept:
            if u1 == u2 and i1 < i2:
                s = expected.setdefault((i1, i2), [0, 0.0, 0.0, 0.0, 0.0, 0.0])
                for index, value in enumerate((1, x, y, x * x, y * y, x * y)):
                    s[index] += value
    df = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    got = {
        (r.item1, r.item2): [r.n, r.sum_x, r.sum_y, r.sum_xx, r.sum_yy, r.sum_xy]
        for r in similarity.pair_moments(similarity.project_ratings(df), max_items).collect()
    }
    assert got == expected


edge_strategy = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=40)


def _levels(edges, source, max_depth):
    adjacency = {}
    for s, d in edges:
        adjacency.setdefault(s, []).append(d)
    seen = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        if seen[v] < max_depth:
            for w in adjacency.get(v, []):
                if w not in seen:
                    seen[w] = seen[v] + 1
                    queue.append(w)
    return seen


line_strategy = st.lists(
    st.lists(st.one_of(st.integers(-3, 20).map(str), st.sampled_from(["x", "7y", "", "#"])),
             min_size=0, max_size=6).map(lambda tokens: " \t".join(tokens) if len(tokens) % 2 else "  ".join(tokens)),
    min_size=0, max_size=15,
)


@SLOW
@given(lines=line_strategy)
def test_degrees_match_a_plain_tokenizer(spark, lines):
    def is_integer(token):
        return re.fullmatch(r"[+-]?[0-9]+", token) is not None

    expected = {}
    for line in lines:
        tokens = re.split(r"[ \t]+", line.strip(" \t"))
        if not is_integer(tokens[0]):
            continue
        head = int(tokens[0])
        degree = sum(1 for t in tokens[1:] if is_integer(t))
        lines_seen, total = expected.get(head, (0, 0))
        expected[head] = (lines_seen + 1, total + degree)
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    got = {r.vertex_id: (r.lines, r.degree) for r in graph.vertex_degrees(graph.parse_adjacency(df)).collect()}
    assert got == expected


token_chars = st.text(alphabet=st.sampled_from(list("abcXYZ019./-_:?=&%")), min_size=1, max_size=12)


@st.composite
def log_records(draw):
    host = draw(token_chars)
    method = draw(st.sampled_from(["GET", "POST", "HEAD", "DELETE"]))
    endpoint = "/" + draw(token_chars)
    protocol = draw(st.one_of(st.none(), st.sampled_from(["HTTP/1.0", "HTTP/1.1", "HTTP/2.0"])))
    status = draw(st.integers(100, 599))
    size = draw(st.one_of(st.none(), st.integers(0, 10**9)))
    seconds = draw(st.integers(0, 2 * 86400 - 1))
    offset_minutes = draw(st.sampled_from([0, -300, 330, 60]))
    tail = draw(st.one_of(st.just(""), st.just(' "-" "agent/1.0"')))
    return host, method, endpoint, protocol, status, size, seconds, offset_minutes, tail


@SLOW
@given(records=st.lists(log_records(), min_size=1, max_size=20))
def test_rendered_log_lines_parse_back(spark, records):
    import datetime as dt

    from tessera.operators import weblogs

    start = dt.datetime(2024, 3, 4)
    lines, expected = [], []
    for host, method, endpoint, protocol, status, size, seconds, offset, tail in records:
        instant = start + dt.timedelta(seconds=seconds)
        local = instant + dt.timedelta(minutes=offset)
        sign = "-" if offset < 0 else "+"
        stamp = local.strftime("%d/%b/%Y:%H:%M:%S") + f" {sign}{abs(offset) // 60:02d}{abs(offset) % 60:02d}"
        request = " ".join(x for x in (method, endpoint, protocol) if x)
        size_text = "-" if size is None else str(size)
        lines.append(f'{host} - - [{stamp}] "{request}" {status} {size_text}{tail}')
        expected.append((host, stamp, method, endpoint, protocol, status, size, instant))
    df = spark.createDataFrame([(x,) for x in lines], "value STRING")
    got = [tuple(r) for r in weblogs.parse_access_log(df).collect()]
    assert got == expected


field_strategy = st.one_of(
    st.integers(-(2**63), 2**63 - 1).map(str),
    st.integers(-10, 10).map(lambda v: f"+{v}" if v >= 0 else str(v)),
    st.sampled_from(["", "x", "4.0", "99999999999999999999", " 7 ", "\t3"]),
)
rating_line_strategy = st.lists(field_strategy, min_size=0, max_size=6).map(
    lambda fields: " " + "::".join(fields) + "\r"
)


def _plain_rating_parse(line):
    """The loader's rule in plain Python: four trimmed integer fields that fit."""
    space = " \t\r\n"
    fields = [f.strip(space) for f in line.strip(space).split("::")]
    if len(fields) != 4 or not all(re.fullmatch(r"[+-]?[0-9]+", f) for f in fields):
        return None
    user, item, rating, seconds = (int(f) for f in fields)
    if not (-(2**63) <= user < 2**63 and -(2**63) <= item < 2**63 and -(2**63) <= seconds < 2**63):
        return None
    if not -(2**31) <= rating < 2**31:
        return None
    return user, item, rating, seconds


@SLOW
@given(lines=st.lists(rating_line_strategy, min_size=1, max_size=25))
def test_rating_lines_match_a_plain_parser(spark, lines):
    from tessera.sources.readers import parse_rating_lines

    df = spark.createDataFrame([(x,) for x in lines], "value STRING")
    ratings, quarantine = parse_rating_lines(df)
    expected = sorted(p for p in map(_plain_rating_parse, lines) if p is not None)
    assert sorted(tuple(r) for r in ratings.collect()) == expected
    assert quarantine.count() == len(lines) - len(expected)
