"""Personal data and URL rules against plain regular expressions. All texts are random."""

import random
import re

from adpulse.llm import personal_data, url_filter


def luhn_sum(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn_sum(digits(m)) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def test_personal_data_equals_plain_patterns():
    rng = random.Random(4)
    found = dict.fromkeys(PLAIN, 0)
    for n in range(20_000):
        letters = ("0123456789 -", "01259.. ", "ab1.@@-% \n", "+0123456789 ().-", "é0١1.@a+ -")[n % 5]
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))
        spans = personal_data.find_spans(text)
        for kind, (pattern, holds) in PLAIN.items():
            plain = [m.span() for m in re.finditer(pattern, text) if holds(m[0])]
            assert [(a, b) for k, a, b, _ in spans if k == kind] == plain, (kind, text)
            found[kind] += len(plain)
    assert min(found.values()) > 100


def plain_verdict(url, listed, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "block" if url in listed else "allow"


def test_url_rules_equal_plain_ones(spark):
    rng = random.Random(6)
    parts = ["http://", "://", "a.org", "org", "b.A.org", "xorg", "com", "/", "/es/", "/es", "?", "#", "/de/x", "é", "."]
    urls = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 6))) for _ in range(1500)] + [None, "http://x.net/1", "http://x.net/2"]
    rules = [("allow", "org", "/"), ("block", "a.org", "/es/"), ("block", "com", "/de/"), ("allow", "b.a.org", "/es/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("x.net/1",)], "address string")
    for r in url_filter.judge_urls(pages, listed, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id], {"http://x.net/1"}, rules), urls[r.page_id]
