"""The operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from carerisk.llm import (
    components, decontamination, license_scan, mixing, near_dedup, personal_data, quality_rules, sharding, substring_dedup,
    suffix_dedup, warc,
)

SCHEMA = "text string, doc_id long, places string, bucket int"


def words(seed: int, n: int, of: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(of)}é" for _ in range(n))


PASSAGE = words(1, 60)
#: Made-up texts: nothing, blanks, copies, near copies, a shared passage, repeated lines, one long text.
TEXTS = [None, "", " \t\n ", "one", PASSAGE, PASSAGE, words(2, 90), words(2, 90) + " end", words(3, 40) + " " + PASSAGE,
         PASSAGE + "\n" + words(4, 40), "\n".join([words(5, 12)] * 9), words(6, 6000), words(6, 3000), "*** $$$ " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids out of order, and columns whose names the operators use themselves."""
    rows = [(t, i, "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def uncovered(units: dict, size: int) -> dict:
    first = {}
    for i in sorted(units):
        for k in range(len(units[i]) - size + 1):
            first.setdefault(tuple(units[i][k: k + size]), i)
    out = {}
    for i, x in units.items():
        gone = [False] * len(x)
        for k in range(len(x) - size + 1):
            if first[tuple(x[k: k + size])] < i:
                gone[k: k + size] = [True] * size
        out[i] = [u for u, g in zip(x, gone) if not g]
    return out


def test_repeated_passages(docs, none):
    split = {i: (t or "").encode().split() for i, t in enumerate(TEXTS)}
    want = uncovered(split, 13)
    got = by_id(substring_dedup.remove_repeated_passages(docs))
    assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in got.items()} == {
        i: (len(w), len(w) - len(want[i]), b" ".join(want[i]).decode()) for i, w in split.items()}
    assert substring_dedup.remove_repeated_passages(none).count() == 0


def test_repeated_strings(docs, none):
    raw = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    want = {i: bytes(x) for i, x in uncovered(raw, 50).items()}
    got = by_id(suffix_dedup.remove_repeated_strings(docs))
    assert {i: (r.n_bytes, bytes(r.kept), r.kept_sha256) for i, r in got.items()} == {
        i: (len(x), want[i], hashlib.sha256(want[i]).hexdigest()) for i, x in raw.items()}
    assert suffix_dedup.remove_repeated_strings(none).count() == 0


def test_common_phrases_spread_over_buckets(spark, monkeypatch):
    """Made-up documents that share a phrase with different text around it, some of them also a whole sentence."""
    monkeypatch.setattr(suffix_dedup, "COMMON", 100, raising=False)
    monkeypatch.setattr(suffix_dedup.X, "bucket_count", lambda size: 4)
    sizes, gathered = {}, suffix_dedup.X.gathered

    def measured(sent, find, buckets, name):
        sizes[name] = [r[1] for r in sent.selectExpr("bucket", f"octet_length({sent.columns[-2]}) AS n").groupBy("bucket").sum("n").collect()]
        return gathered(sent, find, buckets, name)

    monkeypatch.setattr(suffix_dedup.X, "gathered", measured)
    phrase = " greets all readers! "
    texts = [words(i, 8, 10**6) + phrase + (PASSAGE[:99] if i % 5 == 0 else words(i + 600, 8, 10**6)) for i in range(600)]
    got = by_id(suffix_dedup.remove_repeated_strings(spark.createDataFrame([(t, i, "", 0) for i, t in enumerate(texts)], SCHEMA)))
    want = uncovered({i: t.encode() for i, t in enumerate(texts)}, 50)
    assert {i: bytes(r.kept) for i, r in got.items()} == {i: bytes(x) for i, x in want.items()}
    assert max(sizes["repeated-strings"]) < sum(sizes["repeated-strings"]) / 5


@pytest.mark.parametrize("size", [3, 8, 50])
def test_column_ranks_tell_strings_apart(size):
    data = suffix_dedup.np.frombuffer(bytes(random.Random(size).choices(b"ab", k=400)), "uint8")
    starts = suffix_dedup.np.arange(400 - size)
    ranks = suffix_dedup.column_ranks(data, starts, size)
    text = data.tobytes()
    order = sorted({text[s: s + size] for s in starts})
    assert [order[r] for r in ranks] == [text[s: s + size] for s in starts]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, none, size):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = (t or "").lower().encode().split()
        sets[i] = {tuple(w[k: k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                part[a] = min(part[a], part[b])
    got = by_id(near_dedup.near_duplicate_groups(docs, size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), part[i], part[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicate_groups(none).count() == 0


def test_connected_components(spark):
    """A long chain in mixed order, a ring, a star, repeated links and a link of a node with itself."""
    chain = random.Random(3).sample(range(100, 160), 60)
    links = [*itertools.pairwise(chain), (1, 2), (2, 3), (3, 1), (3, 1), (9, 7), (9, 8), (9, 9), (5, 5)]
    got = components.connected_components(spark.createDataFrame(links, "u long, v long"))
    assert sorted(map(tuple, got.collect())) == [(2, 1), (3, 1), (8, 7), (9, 7)] + [(i, 100) for i in range(101, 160)]
    assert components.connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_near_copies_around_the_threshold(spark, monkeypatch):
    """Copies of a made-up passage with one to seven changed words: many lie just under or over the threshold."""
    monkeypatch.setattr(near_dedup, "BLOCK", 500)
    pick = random.Random(9)
    texts = []
    for i in range(70):
        w = PASSAGE.split()
        for k in pick.sample(range(len(w)), 1 + i % 7):
            w[k] = f"x{pick.randrange(9)}"
        texts.append(" ".join(w))
    sets = [{(a, b) for a, b in itertools.pairwise(t.split())} for t in texts]
    part = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and part[i] != part[j]:
            low, high = sorted((part[i], part[j]))
            part = [low if x == high else x for x in part]
    assert 1 < len(set(part)) < len(part)
    got = by_id(near_dedup.near_duplicate_groups(spark.createDataFrame([(t, i, "", 0) for i, t in enumerate(texts)], SCHEMA), 2))
    assert [got[i].component_id for i in range(len(part))] == part


def test_quality_figures(docs, none):
    got = by_id(quality_rules.quality_verdicts(docs))
    for i, t in enumerate(TEXTS):
        w = (t or "").split()
        seen = Counter(tuple(w[k: k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) for j in range(3) if seen[tuple(w[k: k + 3])] > 1}
        lines = [x for x in (t or "").split("\n") if x.split()]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(again), len(lines) - len(set(lines)))
        longest = max((n for n in range(3, 40) if any(c > 1 for c in Counter(tuple(w[k: k + n]) for k in range(len(w) - n + 1)).values())), default=0)
        assert r.longest_repeat == longest or r.longest_repeat >= 39
    assert got[6].kept and not got[10].kept and not got[13].kept and not got[0].kept
    assert quality_rules.quality_verdicts(none).count() == 0


def test_licenses(spark, none):
    texts = [None, "", "Released under the MIT-License.", "The MIT License; an Apache\nlicense", "Licensed under the Apache License, Version 2.0",
             "Licensed under CC BY-NC 4.0.", "mitlicense", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame([(t, i, "", 0) for i, t in enumerate(texts)], SCHEMA)))
    assert [(r.n_base, r.first_word, r.last_word, r.labels, r.score) for _, r in sorted(got.items())] == [
        (0, None, None, "", 0.0), (0, None, None, "", 0.0), (1, 3, 3, "mit,mit-notice", 1.0), (2, 1, 4, "apache,mit", 0.5),
        (1, 3, 3, "apache,apache-notice", 1.0), (0, None, None, "cc-by-restricted", 1.0), (0, None, None, "", 0.0), (0, None, None, "mit-opening", 0.5)]
    assert license_scan.scan_licenses(none).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""


def test_licenses_that_only_begin_like_others(spark):
    """Whole licenses, and made-up changes of their terms."""
    texts = [MIT, MIT.replace("\n\nTHE SOFTWARE", "\n\nThe Software shall be used for Good, not Evil.\n\nTHE SOFTWARE"), MIT.replace("without restriction", "for non-commercial use"),
             BSD, BSD.replace("3. Neither", "3. The end-user documentation must include an acknowledgment. 4. Neither"), BSD[:BSD.index("3.")] + BSD[BSD.index("THIS"):]]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame([(t, i, "", 0) for i, t in enumerate(texts)], SCHEMA)))
    assert [(got[i].labels, got[i].score) for i in range(len(texts))] == [
        ("mit-notice", 1.0), ("mit-opening", 0.5), ("mit-opening", 0.5), ("bsd-notice", 1.0), ("bsd-opening", 0.5), ("bsd-notice", 1.0)]


def test_benchmark_windows(spark, docs, none):
    changed = " ".join("new" if k == 3 else w for k, w in enumerate(PASSAGE.split()))
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, changed), (3, words(99, 30)), (4, None), (5, "...")], "item_id long, text string")
    got = decontamination.benchmark_matches(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(d, i) for d in (4, 5, 8, 9) for i in (1, 2)}
    assert {r.first_word for r in got if r.doc_id == 8 and r.item_id == 1} == {40}
    assert decontamination.benchmark_matches(none, items).count() == 0


#: Made-up personal data.
PRIVATE = [None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111é 4111-1111-1111-1112", "+1 (017) 555-7713++49 30 1234567 +1",
           "😀 a@b.co 🎉 +12345678 ", "9" * 20000, "a" * 50000 + "@b.c", "1 " * 5000] + ['token = "04dbebab91ab85687d33"'] * 5


def test_personal_data(spark, none):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub(r"\D", "", match)
        luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in match.split(".")), "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15}[kind]

    got = by_id(personal_data.find_personal_data(spark.createDataFrame([(t, i, "", 0) for i, t in enumerate(PRIVATE)], SCHEMA)))
    for i, t in enumerate(PRIVATE):
        want = ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, t or "") if valid(k, m[0]))
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert got[i].spans.startswith(want)
    assert got[10].spans == "secret:9:29"
    assert personal_data.find_personal_data(none).count() == 0


def test_announced_secrets(spark):
    """Made-up secrets and identity numbers of every announced kind, and harmless neighbours, among many plain tokens."""
    secrets = ["SSN: |078-05-1120|", "IBAN |DE89 3704 0044 0532 0130 00|.", "password: |hunter|", 'password = "|p4ss!w|"', "passport number: |X1234567|",
               "secret key |wJalrXUtn/K7MDENG+bPxRfiCY|"]
    harmless = ["at 12:30 the key points were: seven", "the number 12 bus", "https://example.com/2024"]
    plain = ['token = "04dbebab91ab85687d33"', "order 1234567890123456 came"] * 200
    texts = [t.replace("|", "") for t in secrets] + harmless + plain
    got = by_id(personal_data.find_personal_data(spark.createDataFrame([(t, i, "", 0) for i, t in enumerate(texts)], SCHEMA)))
    assert [got[i].spans for i in range(len(secrets) + len(harmless))] == [
        f"secret:{t.index('|')}:{t.rindex('|') - 1}" for t in secrets] + [""] * len(harmless)


def test_long_values(spark):
    """Made-up secrets whose first digit comes late or that hold many marks, among many plain tokens."""
    late, marked = "abcdefgh" * 20 + "7", ".".join(["x"] * 60) + "9"
    texts = [f"api key: {late} end", f"secret = {marked} end", "key." * 20_000] + ['token = "04dbebab91ab85687d33"', "order 1234567890123456 came"] * 200
    got = by_id(personal_data.find_personal_data(spark.createDataFrame([(t, i, "", 0) for i, t in enumerate(texts)], SCHEMA)))
    assert [got[i].spans for i in range(3)] == [f"secret:9:{9 + len(late)}", f"secret:9:{9 + len(marked)}", ""]


def test_text_full_of_matches(spark):
    """Places stay right over 100,000 matches in one text; the numbers are made up."""
    numbers = [f"+49 30 {1234567 + i}" for i in range(100_000)]
    text = spark.createDataFrame([(", ".join(numbers), 1, "", 0)], SCHEMA)
    got, at, want = personal_data.find_personal_data(text).first(), 0, []
    for n in numbers:
        want.append(f"phone:{at}:{at + len(n)}")
        at += len(n) + 2
    assert got.n_phone == 100_000 and got.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()


def test_smallest_largest_shard():
    pick = random.Random(8)
    for _ in range(200):
        sizes, shards = [pick.randint(0, 20) for _ in range(pick.randint(0, 7))], pick.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(map(largest, itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)))
        assert largest(sharding.minimax_cuts(sizes, shards)) == best


def test_shards(docs, none):
    rows = sharding.shard_documents(docs, 3).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert {r.shard for r in rows} == {0, 1, 2}
    for k in range(3):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))
    where = {r.doc_id: r.shard for r in rows}
    assert where[4] == where[5] and where[0] == where[1]
    assert sharding.shard_documents(none).count() == 0


def test_mixture_moves_shortages_to_siblings_first(spark, none):
    rows = [("a b c d e f g h i j", i, d, s) for i, (d, s) in enumerate([("x", "p")] * 2 + [("x", "q")] * 50 + [("y", "r")] * 50 + [("y", None)])]
    docs = spark.createDataFrame(rows, "text string, doc_id long, domain string, source string")
    got = mixing.mix(docs, ("domain", "source"), {"domain": {"x": 3, "y": 1}, "source": {"": 0}}, budget=400, max_epochs=2).collect()
    used = Counter()
    for r in got:
        used[r.domain, r.source] += r.used_tokens
    assert used == {("x", "p"): 40, ("x", "q"): 260, ("y", "r"): 100}
    assert {r.epochs for r in got if r.source == "p"} == {2}
    assert mixing.mix(mixing.with_domain(none.selectExpr("*", "'s' AS source", "'en' AS lang"))).count() == 0


def test_archive_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300000, "\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = f"file://{tmp_path}/warc"
    warc.write_pages(pages, path)
    assert {bytes(r.payload).decode() for r in warc.read_warc(spark, path).where("record_type = 'response'").collect()} == {h or "" for h in html}
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.page_records(warc.read_warc(spark, path)).collect()}
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    first = {i: min(j for j, g in enumerate(html) if (g or "") == (h or "")) for i, h in enumerate(html)}
    assert got == {(i, len((h or "").encode()), digest(h), "response" if first[i] == i else "revisit", None if first[i] == i else first[i])
                   for i, h in enumerate(html)}
    assert [r.refers_to for r in warc.read_warc(spark, path, payloads=False).where("record_id = 'urn:page:3'").collect()] == ["urn:page:2"]
