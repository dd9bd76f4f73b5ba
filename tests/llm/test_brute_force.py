"""Operators of the training-data package against plain loops over small made-up tables."""

import random
import re
from itertools import combinations
from urllib.parse import urlsplit

from sparkprep.llm import near_duplicates, secrets, url_filter

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "el", "ion", "ur")]


def edited(text, changes, rng):
    """The same words with some replaced."""
    words = text.split()
    for at in rng.sample(range(len(words)), changes):
        words[at] = rng.choice(WORDS) + "x"
    return " ".join(words)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    """Copies with more and more changes around the threshold, a chain of them, repeats, a very long text and empty ones."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 10)  # so that one group fills many blocks
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = " ".join(rng.choices(WORDS, k=rng.choice([8, 60, 300])))
        texts += [base, base.upper(), *(edited(base, min(changes, 8), rng) for changes in (1, 1, 2, 3, 5, 8))]
    chain = " ".join(rng.choices(WORDS, k=200))
    for _ in range(40):
        texts.append(chain := edited(chain, 1, rng))
    long = " ".join(rng.choices(WORDS, k=100_000))
    texts += [long, long + " end", "", None, " \n", "one two", "ONE\ttwo", "one two three"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles string")

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_credentials_by_form_equal_plain_patterns(spark):
    """Random joints of made-up credentials, their parts and separators, and one very long text."""
    forms = {
        "assign": (r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    parts = ["password", "ToKeN", "api_key", "APIKEY", "=", ": ", '"', "'", " ", "\n", "abcdefgh", "short", "AKIA", "AKIAABCDEFGHIJKL", "0123456789abcdef", "é", "🙂", "/", "-"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(parts, k=rng.choice([2, 9, 40]))) for _ in range(600)] + ["".join(rng.choices(parts, k=40_000)), "", None]
    found = secrets.scan_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string"))
    for row in found.select("i", "secrets").collect():
        want = {(kind, m.start(), m.end()) for kind, (form, holds) in forms.items() for m in re.finditer(form, texts[row["i"]] or "") if holds(m)}
        assert {(s["kind"], s["start"], s["end"]) for s in row["secrets"] if s["kind"] != "entropy"} == want
    assert secrets.scan_secrets(found.limit(0).select("text")).count() == 0


def test_listed_addresses_equal_a_set(spark, monkeypatch):
    """A filter so small that most addresses pass it: the join must still tell them apart."""
    monkeypatch.setattr(url_filter, "FILTER_BLOCKS", 2)
    urls = [f"http://{'www.' * (i % 2)}site{i % 50}.org/p{i % 7}" for i in range(400)] * 2
    listed = [u for u in urls if hash_of(u) % 5 == 0]
    judged = url_filter.judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string"), spark.createDataFrame([(u,) for u in listed], "url string"), [])
    blocked = {hosted(u) for u in listed}
    rows = judged.collect()
    assert len(rows) == len(urls) and all((r["verdict"] == "block") == (hosted(r["url"]) in blocked) for r in rows)
    assert url_filter.judge_urls(judged.limit(0), judged.select("url").limit(0), []).count() == 0


def test_the_filter_grows_with_the_list_up_to_its_bound():
    assert [url_filter.filter_size(n) for n in (0, 1, 4000, 10**9)] == [1, 1, 1000, url_filter.FILTER_BLOCKS]


def hash_of(url):
    return sum(map(ord, url))


def hosted(url):
    parts = urlsplit(url)
    return parts.netloc.removeprefix("www.") + parts.path
