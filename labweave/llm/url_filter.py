"""Judge URLs by curated rules and, where none fits, by a logistic regression on character n-grams of host and path."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule (host and the start of the path) to verdict. A rule also holds for subdomains; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A small labelled table to learn from, on reserved names: what junk sites call themselves, and what others do.
BLOCKED_URLS = """
http://cheap-pills.example/buy/viagra  http://online-pharmacy.example/cialis-discount  http://pills-no-prescription.example/order
http://best-casino.example/bonus  http://casino-slots.example/free-spins  http://poker-betting.example/jackpot
http://sports-bet.example/odds/bonus  http://xxx-videos.example/porn  http://free-porn.example/adult  http://sex-cams.example/live-xxx
http://adult-dating.example/hot-singles  http://spam-links.example/seo  http://link-farm.example/backlinks  http://seo-spam.example/farm
http://content-farm.example/click-here  http://payday-loans.example/fast-cash  http://quick-loan.example/cheap-credit
http://free-download-crack.example/keygen  http://warez-torrent.example/serial-crack  http://replica-watches.example/cheap-rolex
http://win-free-prize.example/claim  http://get-rich-quick.example/earn-money  http://malware-update.example/free-antivirus
http://phishing-login.example/verify-account  http://miracle-diet.example/weight-loss-pills  http://click-bait.example/you-wont-believe
""".split()
ALLOWED_URLS = """
https://www.city-library.example/en/catalogue/12  https://news.daily-herald.example/2021/05/story.html  https://blog.gardening.example/en/roses
https://university.example/department/physics  https://docs.software.example/manual/install.html  https://museum.example/de/ausstellung/7
https://www.weather.example/fr/paris  https://recipes.kitchen.example/es/sopa  https://m.newspaper.example/en/politics/88
https://forum.cycling.example/thread/451  https://school.example/timetable  https://health.ministry.example/advice/vaccines
https://www.railway.example/stations/north  https://history-society.example/articles/33  https://blog.travel.example/en/mountains
https://science-journal.example/volume/9/paper.html  https://orchestra.example/concerts  https://www.football-club.example/fixtures
https://m.radio.example/programme/morning  https://wiki.astronomy.example/Saturn  https://town-council.example/en/minutes/204
https://bakery.example/about  https://www.theatre.example/fr/programme  https://law.example/cases/1998/17  https://birds.example/es/aves/3
https://www.thornton.example/en/219/  https://m.station.example/en/673  https://blog.hether.example/de/503  https://inger.example/fr/144.html
https://river-trust.example/map?page=2  https://www.bridge.example/en/756#top  https://parents.example/en/questions/90  https://lectures.example/en/381
""".split()
FEATURES = 1 << 15
#: The regression is fitted on so many labelled URLs at most, those with the least hashes.
SAMPLE_URLS = 4_000
_SIZES = (3, 4, 5)


def with_address(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty if ``url`` is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(host, capitals, capitals.lower()), "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)})


def with_rule(addresses: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``rule``, the longest rule that fits ``host`` and ``path``, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return addresses.withColumn("rule", fitting)


def ngrams(host: str, path: str) -> np.ndarray:
    """Distinct hashed n-grams; those of the host and of the path are different features."""
    found = set()
    for kind, text in (("h", f"^{host}$"), ("p", f"{re.sub('[0-9]+', '0', path)}$")):
        found.update(xxhash.xxh3_64_intdigest(kind + text[k : k + size]) % FEATURES for size in _SIZES for k in range(len(text) - size + 1))
    return np.fromiter(found, dtype=np.int64, count=len(found))


def fit(rows: list[tuple[str, str, bool]], passes: int = 12, seed: int = 5) -> np.ndarray:
    """Weights and, as last entry, the bias of a regression that tells blocked from allowed (host, path) rows."""
    weights, memory = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-2)
    if not rows:
        weights[-1] = -1.0
        return weights
    features = [np.append(ngrams(host, path), FEATURES) for host, path, _ in rows]
    blocked = np.array([bad for *_, bad in rows], dtype=float)
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for row in random.permutation(len(rows)):
            at = features[row]
            gradient = blocked[row] - 1 / (1 + np.exp(-weights[at].sum()))
            memory[at] += gradient**2
            weights[at] += 0.1 * gradient / np.sqrt(memory[at])
    return weights


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every URL.

    ``urls`` has ``page_id`` and ``url``; other columns are ignored. ``labelled`` has ``url`` and ``verdict`` (``allow`` or
    ``block``); the regression is fitted on a bounded sample of it, and without any row it allows all. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``, the regression's probability. A null URL has an empty host
    and path and is judged like any other; repeated rows come back as often as they came.
    """
    known = with_address(labelled.where("url is not null and verdict in ('allow', 'block')").select("url", "verdict").distinct())
    sample = known.orderBy(F.xxhash64("url"), "url", "verdict").limit(SAMPLE_URLS).collect()
    weights = fit([(row["host"], row["path"], row["verdict"] == "block") for row in sample])
    shared = urls.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = shared.value
        for batch in batches:
            sums = [weights[ngrams(host, path)].sum() + weights[-1] for host, path in zip(batch["host"], batch["path"], strict=True)]
            yield batch.assign(block_score=1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -500, 500))))

    addresses = with_rule(with_address(urls.select("page_id", "url")), rules).drop("url")
    kind = dict(urls.dtypes)["page_id"]
    scored = addresses.mapInPandas(score, f"page_id {kind}, host string, path string, rule string, block_score double")
    own = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(ruled, own).alias("verdict"), "block_score")


def run_judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for all pages by the curated rules and what the labelled URLs teach."""
    rows = [(url, "block") for url in BLOCKED_URLS] + [(url, "allow") for url in ALLOWED_URLS]
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.createDataFrame(rows, "url string, verdict string"), RULES)
