"""Vectors, web archive records and tool calls."""

import json
from datetime import datetime, timedelta

import numpy as np

from workforce.llm import neighbours, revisits, tool_calls


def test_nearest_equal_exact_search(spark):
    numbers = np.random.default_rng(5)
    centres = numbers.normal(size=(20, 16))
    data = (centres[numbers.integers(0, 20, 3_000)] + numbers.normal(size=(3_000, 16)) * 0.4).astype(np.float32)
    data[2_000:2_900] = data[100]  # one vector with a third of all rows
    rows = [(i, x.tolist(), 1) for i, x in enumerate(data)]
    odd = [(-1, None, 1), (-2, [0.0] * 16, 1), (-3, [float("nan")] * 16, 1), (-4, [None] * 16, 1), (-5, [1.0] * 3, 1), (-6, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = neighbours.find_nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 3_000, 50):
        away = np.sqrt(((data.astype(np.float64) - data[query].astype(np.float64)) ** 2).sum(axis=1))
        exact = [i for i in np.lexsort((np.arange(3_000), away)) if i != query][:10]
        own = sorted((x for x in found if x.query_id == query), key=lambda x: x.rank)
        assert [x.rank for x in own] == list(range(1, 11))
        assert np.allclose([x.score for x in own], [away[x.vec_id] for x in own], rtol=0, atol=1e-12)
        hits += len({x.vec_id for x in own} & set(exact))
        if away[exact[-1]] == 0:
            assert [x.vec_id for x in own] == exact
    assert hits >= 0.95 * 600 and len(found) == 600


def test_recall_holds_over_hundreds_of_lists(spark):
    data = np.random.default_rng(6).normal(size=(12_000, 24)).astype(np.float32)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<float>")
    found = neighbours.find_nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, list_size=20).collect()
    hits = 0
    for query in range(0, 12_000, 100):
        exact = np.argsort(((data - data[query]) ** 2).sum(axis=1))[1:11]
        hits += len({x.vec_id for x in found if x.query_id == query} & set(exact.tolist()))
    assert len(found) == 1_200 and hits >= 0.9 * 1_200, hits


def test_nearest_among_clusters(spark):
    """Clusters that many lists share: a query's nearest centroid may be much
    nearer than those of the lists with its neighbours."""
    numbers = np.random.default_rng(4)
    data = (numbers.normal(size=(30, 64))[numbers.integers(0, 30, 6_000)] + 0.5 * numbers.normal(size=(6_000, 64))).astype(np.float32)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<float>")
    found = neighbours.find_nearest(vectors, vectors.where("vec_id % 50 = 0"), list_size=32).collect()
    away = neighbours._squares(data[::50].astype(np.float64), data.astype(np.float64))
    away[np.arange(120), np.arange(0, 6_000, 50)] = np.inf
    nearest = {(50 * i, int(j)) for i, row in enumerate(np.argsort(away, axis=1)[:, :10]) for j in row}
    assert len(nearest & {(x.query_id, x.vec_id) for x in found}) >= 0.95 * len(nearest)


def test_nearest_in_tiny_tables(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(x.rank, x.vec_id) for x in neighbours.find_nearest(rows, rows.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert neighbours.find_nearest(rows.limit(0), rows.limit(0)).collect() == []


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    rows = [
        (1, "response", "http://www.Example.com/a/?y=2&x=1", at(1), "HTTP/1.1 200 OK\r\nETag: \"v1\"\r\nContent-Type: text/html\r\nAge: 1", "first"),
        (2, "response", "https://example.com:443/a?x=1&y=2#top", at(3, 5), "HTTP/1.1 200 OK\r\nEtag: \"v2\"", "second"),
        (3, "revisit", "example.com/a?x=1&y=2", at(2), "HTTP/1.1 304 Not Modified\r\netag: W/\"v1\"\r\nage: 9\r\nContent-Type: none", None),
        (4, "revisit", "http://example.com/a?x=1&y=2", at(3, 5), "ETag: \"v1\"", None),
        (5, "revisit", "http://example.com/a?x=1&y=2", at(3, 6), "ETag: \"v1\"", None),
        (6, "revisit", "http://example.com/a?x=1&y=2", at(9), "Date: today", None),
        (7, "revisit", "http://example.com/b", at(9), None, None),
        (8, "revisit", None, None, None, None), (9, None, None, None, None, None), (None, "revisit", "x", at(1), "", None)]
    records = spark.createDataFrame(rows, "record_id long, type string, url string, captured_at timestamp, headers string, body string")
    found = {x.record_id: x for x in revisits.resolve_revisits(records).collect()}
    assert {i: (x.state, x.source_id, x.body) for i, x in found.items()} == {
        1: ("full", 1, "first"), 2: ("full", 2, "second"), 3: ("resolved", 1, "first"), 4: ("resolved", 1, "first"),
        5: ("changed", 2, None), 6: ("unverified", 2, None), 7: ("unmatched", None, None), 8: ("unmatched", None, None)}
    assert found[3].headers == {"etag": 'W/"v1"', "content-type": "text/html", "age": "9"}
    assert revisits.resolve_revisits(records.limit(0)).collect() == []


def test_revisits_equal_a_plain_search(spark):
    numbers = np.random.default_rng(8)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        # Made-up records: one URL has a third of them, ids and times repeat, some rows come twice.
        url = "a.org/" if i % 3 == 0 else f"a.org/{numbers.integers(12)}"
        kind, tag = ("response", "revisit")[int(numbers.integers(2))], f'ETag: "{numbers.integers(3)}"'
        at = start + timedelta(seconds=int(numbers.integers(1_000)))
        rows += [(int(numbers.integers(500)), kind, url, at, tag, f"body {i}" if kind == "response" else None, i)] * (1 + i % 2)
    records = spark.createDataFrame(
        rows, "record_id long, type string, url string, captured_at timestamp, headers string, body string, source_id long")

    def plain(row):
        record, kind, url, at, tag, body, _ = row
        url = url.rstrip("/")
        if kind == "response":
            return record, url, at, "full", record, body
        earlier = [x for x in rows if x[1] == "response" and x[2].rstrip("/") == url and x[3] < at]
        if not earlier:
            return record, url, at, "unmatched", None, None
        best = max(earlier, key=lambda x: (x[3], x[0], x[4], x[5]))
        return (record, url, at, *(("resolved", best[0], best[5]) if best[4] == tag else ("changed", best[0], None)))

    found = [(x.record_id, x.url, x.captured_at, x.state, x.source_id, x.body) for x in revisits.resolve_revisits(records).collect()]
    assert sorted(found, key=str) == sorted(map(plain, rows), key=str)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: "b" needs a later one, "x" and "y" each other.
    calls = spark.createDataFrame(
        [(1, 0, "a", "add", '{"n": 2.0, "m": [1, true]}'), (1, 2, "b", "add", '{"n": {"$result": "c"}}'), (1, 4, "c", "add", '{"n": "2"}'),
         (2, 0, "x", "add", '{"n": {"$result": "y"}}'), (2, 1, "y", "add", '{"n": {"$result": "x"}}'),
         (3, 0, "a", "none", "{"), (3, 0, "a", "none", "{"), (None, 0, "a", None, None), (4, None, "z", None, None)],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 1, "a", "3"), (3, 5, "lost", None)], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", '{"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}}')], "name string, schema string")
    found = {(x.conv_id, x.call_id): x for x in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (x.level, x.state, x.errors) for k, x in found.items()} == {
        (1, "a"): (0, "linked", []), (1, "b"): (1, "unanswered", []), (1, "c"): (0, "unanswered", ["$.n: not integer"]),
        (2, "x"): (None, "unanswered", []), (2, "y"): (None, "unanswered", []), (3, "a"): (0, "unanswered", ["not JSON"]),
        (3, "lost"): (0, "orphan", []), (4, "z"): (0, "unanswered", ["not JSON"])}
    assert found[1, "a"].record == '{"arguments":{"m":[1,true],"n":2},"call_id":"a","name":"add","result":"3"}'
    assert json.loads(found[3, "lost"].record)["name"] is None
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas.limit(0)).collect() == []


def test_odd_arguments_and_schemas_are_reported(spark):
    # Made-up calls, one for each fault.
    deep = '{"a":' * 2_000 + "1" + "}" * 2_000
    node = '{"$ref": "#/$defs/node", "$defs": {"node": {"required": ["v"], "properties": {"next": {"$ref": "#/$defs/node"}}}}}'
    cases = [
        ('{"a": "\\ud83d"}', "{}", []), (deep, "{}", ["nested too deeply"]), ("[" * 200_000, "{}", ["nested too deeply"]),
        ("{}", '{"required": true}', ["schema: $.required has a wrong value"]),
        ("{}", '{"type": 5}', ["schema: $.type has a wrong value"]),
        ("1", '{"minimum": "1"}', ["schema: $.minimum has a wrong value"]),
        ("{}", '{"properties": {"a": {"pattern": "x"}}}', ["schema: $.properties.a.pattern is not supported"]),
        ("1", '{"enum": [true]}', ["$: not an option"]), ("1.0", '{"enum": [1]}', []),
        ("1", '{"anyOf": [{"type": "string"}, {"minimum": 2}]}', ["$: fits no option"]),
        ("3", '{"anyOf": [{"type": "string"}, {"minimum": 2}]}', []),
        ("3", '{"oneOf": [{"type": "integer"}, {"minimum": 2}]}', ["$: doesn't fit exactly one option"]),
        ('{"v": 1, "next": {"next": {"v": 2}}}', node, ["$.next.v: missing"]),
        ("1", '{"$ref": "#"}', ["schema: refers to itself"]), ("1", '{"$ref": "#/$defs/x"}', ["schema: refers to a part that it lacks"]),
        ('{"a": 1, "b": "x"}', '{"additionalProperties": {"type": "integer"}}', ["$.b: not integer"]),
        ('{"a": 1}', '{"additionalProperties": false}', ["$.a: unexpected"]), ("null", "[]", ["schema: $ is no schema"]),
    ]
    calls = spark.createDataFrame([(1, i, f"c{i}", f"tool{i}", x, "own") for i, (x, _, _) in enumerate(cases)],
                                  "conv_id long, turn long, call_id string, name string, arguments string, level string")
    results = spark.createDataFrame([(1, 1, "c0", "x", "own")], "conv_id long, turn long, call_id string, content string, name string")
    schemas = spark.createDataFrame([(f"tool{i}", x, 1) for i, (_, x, _) in enumerate(cases)], "name string, schema string, conv_id long")
    found = tool_calls.link_tool_calls(calls, results, schemas).orderBy("turn").collect()
    assert [x.errors for x in found] == [x for _, _, x in cases]
    assert json.loads(found[0].record)["arguments"] == {"a": "\ufffd"}
    assert json.loads(found[1].record)["arguments"] is None


def test_graph_search_reads_a_falling_share_of_lists():
    numbers, recalls, shares = np.random.default_rng(9), [], []
    for count in (600, 2_000):
        centroids = numbers.normal(size=(count, 16))
        away = neighbours._squares(centroids, centroids)
        graph = neighbours.Graph(centroids, np.argsort(away, axis=1)[:, :13])
        width = round(3 * count ** 0.5)
        found, squares = neighbours.nearest_centroids(graph, centroids[:40] + 0.1, width)
        exact = neighbours._squares(centroids[:40] + 0.1, centroids)
        assert np.allclose(squares, np.take_along_axis(exact, found, axis=1)) and (np.diff(squares) >= 0).all()
        nearest = np.argsort(exact, axis=1)[:, :width]
        recalls.append(np.mean([len(np.intersect1d(x, y)) / width for x, y in zip(found, nearest)]))
        shares.append(width / count)
    assert min(recalls) > 0.95 and shares[1] < 0.6 * shares[0]
    few = neighbours.Graph(centroids[:3], np.argsort(away[:3, :3], axis=1))
    assert neighbours.nearest_centroids(few, centroids[:2], 24)[0].shape == (2, 3)
