from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.builders import make_df, values
from tests.llm.texts import with_clashing_columns
from wakeline.llm.bloom_cascade import build_cascade
from wakeline.llm.queries import URL_RULES
from wakeline.llm.url_filter import apply_url_rules

RULES_SCHEMA = "verdict string, host string, path string"


def test_multilevel_bloom_cascade_is_exact_over_key_universe(spark):
    universe = [f"key {i}" for i in range(30_000)]
    member_keys = [*Random(1).sample(universe, 300), "listed but never seen"]
    cascade = build_cascade(
        *(
            make_df(spark, zip([*keys, *keys, None]), "key string")
            for keys in (member_keys, universe)
        )
    )
    lookup_keys = pa.array([*universe, member_keys[-1], None])
    assert len(cascade.levels) > 2
    assert sorted(
        lookup_keys.filter(cascade.contains(lookup_keys)).to_pylist()
    ) == sorted(member_keys)
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * len(member_keys)
    with pytest.raises(ValueError, match="needs over 16 bytes"):
        build_cascade(
            make_df(spark, zip(member_keys), "key string"),
            make_df(spark, [], "key string"),
            max_bytes=16,
        )


def test_example_urls_match_expected_rules(any_spark):
    expected = {
        "http://A.Example.ORG/es/1?x=/de/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/?to=http://example.org/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/de": ("É.com", "/de", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"://{'a.' * 20_000}com/fr/\n": (
            f"{'a.' * 20_000}com",
            "/fr/\n",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        make_df(any_spark, zip([*expected] * 2), "url string"),
        "host",
        "key",
        "_outcome",
    )
    result_df = apply_url_rules(pages_df, make_df(any_spark, URL_RULES, RULES_SCHEMA))
    actual = Counter(
        values(result_df, "url", "host", "path", "rule", "verdict", "key", "_outcome")
    )
    assert actual == {
        (url, *outcome, "mine", "mine"): 2 for url, outcome in expected.items()
    }
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_random_rules_match_brute_force_reference(spark):
    rng = Random(4)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 5)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randrange(6)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(80)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(2000)]

    def match_longest_rule(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (
            (best_match[1] + best_match[2], best_match[0])
            if best_match
            else (None, "block")
        )

    pages_df = make_df(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        "n long, url string",
    )
    result_df = apply_url_rules(
        pages_df,
        make_df(spark, [*rules, (None, "a", "/"), ("allow", None, None)], RULES_SCHEMA),
        default="block",
    )
    assert values(result_df, "rule", "verdict", by="n") == [
        match_longest_rule(*parts) for parts in url_parts
    ]


def test_empty_rules_allow_all_urls_and_malformed_rules_raise(spark):
    pages_df = make_df(spark, [("http://a.org/",)], "url string")
    assert values(
        apply_url_rules(pages_df, make_df(spark, [], RULES_SCHEMA)), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(ValueError, match="a.orgx"):
        apply_url_rules(
            pages_df, make_df(spark, [("block", "a.org", "x")], RULES_SCHEMA)
        )
