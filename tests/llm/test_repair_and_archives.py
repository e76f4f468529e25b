"""Filter audits, conversation repair and web archives against plain restatements, on small made-up rows."""

import gzip
import hashlib
import random
import re
import zlib
from base64 import b32encode
from functools import cache
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from adtrail.llm import conversation_repair, filter_audit, jobs, web_archives
from adtrail.session import new_work_path

WORD = r"[^\x20\x09-\x0D]+"


def test_filter_audit_of_documents(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "word " * 200, "word " * 300, "One TWO three " * 80, "a|b", *(" ".join(f"w{k}" for k in range(n)) for n in (150, 199, 200, 400, 900))]
    rows = [(k, draw.choice(texts), draw.choice(["x", "y", None]), "taken") for k in range(300)] + [(7, "a|b", "x", None), (None, "a|b", "y", None)]
    path = new_work_path(spark, "test_audit")
    spark.createDataFrame(rows, "doc_id long, text string, source string, `first` string").write.parquet(f"{path}/documents.parquet")
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 200)] + [(4, 0, 0), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")

    least = {}
    for key, text, *_ in rows:
        if key is not None:
            least[text or ""] = min(key, least.get(text or "", key))
    judged = []
    for key, text, source, _ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": key != least.get(text, key)}
        known = key is not None and key < 200
        judged.append((source or "", fails, known and key % 2 == 1, known and key % 5 == 0))
    expected, removals = {}, {}
    for part in ("", "x", "y"):
        for order in permutations("ABCDE"):
            left = [r for r in judged if r[0] == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if r[1][letter]]
                left = [r for r in left if not r[1][letter]]
                removals[part, letter] = removals.get((part, letter), 0) + len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), sum(r[1][letter] for r in everyone) - len(gone),
                    sum(r[1][letter] and sum(r[1].values()) == 1 for r in everyone), sum(r[2] for r in gone), sum(r[3] for r in gone)]
    found = jobs.corpus_filter_audit(spark, path).collect()
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removals[r.part, r.filter_order[r.step - 1]]


def test_filter_audit_of_other_filters_and_no_rows(spark):
    df = spark.createDataFrame([("p", True, False), ("p", True, True), ("p", None, False), (None, False, True)], "part string, x boolean, y boolean")
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed) for r in filter_audit.audit_filters(df, "xy", "part").collect()}
    assert found["p", "xy", 1] == (1, 2) and found["p", "xy", 2] == (1, 0) and found["p", "yx", 2] == (1, 1) and found["", "xy", 2] == (0, 1)
    assert filter_audit.audit_filters(df.limit(0), "xy", "part").isEmpty()


def _repaired(turns):
    """Plain restatement: the cheapest edits from each turn on, by recursion from the end."""
    seen, faults, roles = set(), [], [role for _, role, _ in turns]
    for _, role, text in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else None if letters[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(k, before, inserts):
        ways = [(0, "", ())] if k == len(turns) and before in ("", "a") else []
        if inserts < 3:
            cost, audit, lines = best(k, follows[before], inserts + 1)
            ways.append((cost + 5, "I" + audit, ({"u": "user:", "a": "assistant:"}[follows[before]], *lines)))
        if k < len(turns):
            cost, audit, lines = best(k + 1, before, 0)
            ways.append((cost + 2, "D" + audit, lines))
            if faults[k] not in ("blank", "duplicate"):
                late = 5 * (faults[k] == "truncated")
                initial, text = roles[k][:1], turns[k][2]
                if initial == follows[before] or (initial == "s" and before == ""):
                    cost, audit, lines = best(k + 1, initial, 0)
                    ways.append((cost + late, "K" + audit, (f"{roles[k]}:{text}", *lines)))
                cost, audit, lines = best(k + 1, follows[before], 0)
                ways.append((cost + late + 1, "R" + audit, ({"u": "user:", "a": "assistant:"}[follows[before]] + text, *lines)))
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_are_repaired_at_least_cost(spark):
    # Made-up turns.
    draw, rows = random.Random(5), []
    for key in range(400):
        for _ in range(draw.choice([1, 2, 3, 5, 8, 12])):
            rows.append((key, draw.choice([None, 0, 1, 2, 3, 4, 5, 9, 12]), draw.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
                         draw.choice(["Hello.", "What now?", "It ends", "é!\n", "", None, " \t", "Well.", "So?", "Yes!", "1.", "2."])))
    rows += [(None, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(4)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = {}
    for key in {r[0] for r in rows}:
        turns = [(t, " " if role is None else role, " " if text is None else text) for k, t, role, text in rows if k == key]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        expected[key] = _repaired(turns)
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_conversations(df).collect()}
    assert found == expected
    assert conversation_repair.repair_conversations(df.limit(0)).isEmpty()


def test_long_conversation_in_packed_blocks(monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", 16)
    turns = [(k, ("user", "assistant", "user")[k % 3], f"Made-up turn {k}.") for k in range(150)]
    going = conversation_repair.Repair()
    for number, role, text in turns:
        going.add(number, role, text, None)
    assert len(going.packed) == 9 and going.result() == _repaired(turns)


PAGES = [(1, "http://a.example/x y\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/", None), (4, "http://b.example/", ""),
         (5, "http://c.example/", "<p>WARC/1.1\r\n\r\n\x1f\x8b\x08</p>" * 50), (6, "u", "<p>é</p>"), (6, "u", "<p>é</p>"), (None, "u", "<p>é</p>")]


@pytest.mark.parametrize("common", [1, 1_000_000])
def test_archives_round_trip(spark, monkeypatch, common):
    monkeypatch.setattr(web_archives, "COMMON", common)
    pages = spark.createDataFrame([(*p, "taken") for p in PAGES], "page_id long, url string, html string, digest string")
    path = new_work_path(spark, "test_archives")
    web_archives.write_archives(pages, f"{path}/all", archive_bytes=600)
    found = web_archives.read_archives(spark, f"{path}/all").collect()
    assert all(r.fault is None for r in found) and len({r.archive for r in found}) > 1
    assert sorted((r.record_id, r.type, r.refers_to or "") for r in found) == sorted(
        [("urn:page:1", "response", ""), ("urn:page:2", "revisit", "urn:page:1"), ("urn:page:3", "response", ""), ("urn:page:4", "revisit", "urn:page:3"),
         ("urn:page:5", "response", ""), ("urn:page:6", "revisit", "urn:page:1"), ("urn:page:6", "revisit", "urn:page:1"), ("urn:page:", "response", "")])
    whole = {f"urn:page:{'' if k is None else k}": (html or "").encode() for k, _, html in PAGES}
    for r in found:
        payload = whole[r.record_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload == (None if r.type == "revisit" else payload)
    assert {r.uri for r in found if r.record_id == "urn:page:1"} == {"http://a.example/x%20y%0A"}

    web_archives.write_archives(pages, f"{path}/longer", least_bytes=9)
    assert {r.type for r in web_archives.read_archives(spark, f"{path}/longer", payloads=False).collect() if r.record_id == "urn:page:4"} == {"response"}
    web_archives.write_archives(pages.limit(0), f"{path}/none")
    assert web_archives.read_archives(spark, f"{path}/none").isEmpty()


def _records():
    return [web_archives.page_record(str(k), f"http://made.example/{k}", random.Random(k).randbytes(400 + k), None, "2024-01-01T00:00:00Z") for k in range(6)]


def _ids(entries):
    return [e.fields["warc-record-id"][10:-1] if e.fault is None else (e.start, e.end, e.fault) for e in entries]


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_what_is_damaged(packed):
    # Archives damaged on purpose.
    parts = [gzip.compress(r) if packed else r for r in _records()]
    at = [0]
    for part in parts:
        at.append(at[-1] + len(part))
    whole = b"".join(parts)
    assert _ids(web_archives.scan_archive(whole)) == ["0", "1", "2", "3", "4", "5"]

    middle = at[2] + len(parts[2]) // 2
    flipped = whole[:middle] + bytes([whole[middle] ^ 255]) + whole[middle + 1 :]
    fault = "unreadable" if packed else "digest"
    assert _ids(web_archives.scan_archive(flipped)) == ["0", "1", (at[2], at[3], fault), "3", "4", "5"]

    torn = whole[: at[1] + 100] + whole[at[3] :]  # the rest of one record and all of the next are missing
    assert _ids(web_archives.scan_archive(torn)) == ["0", (at[1], at[1] + 100, "unreadable"), "3", "4", "5"]

    junk = b"\x1f\x8b\x08 junk WARC/1.1\r\n" * 3
    assert _ids(web_archives.scan_archive(junk + whole[:-20])) == [
        (0, len(junk), "unreadable"), "0", "1", "2", "3", "4", (len(junk) + at[5], len(junk) + len(whole) - 20, "unreadable")]
    assert _ids(web_archives.scan_archive(b"")) == [] and _ids(web_archives.scan_archive(b"no archive")) == [(0, 10, "unreadable")]


def test_archives_of_both_kinds_and_several_records_in_a_member():
    records = _records()
    assert _ids(web_archives.scan_archive(records[0] + gzip.compress(records[1] + records[2]) + records[3])) == ["0", "1", "2", "3"]
    assert zlib.decompress(web_archives._EMPTY_MEMBER, 31) == b""
