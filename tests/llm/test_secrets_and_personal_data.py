"""Secrets and personal data against plain Python, and what the context reveals. All of it is made up for the test."""

import random
import re
import string

from pyspark.sql import functions as F

from demlake.llm import personal_data, secret_scan
from demlake.llm.spans import listed


def spans(found, column):
    return [r.s for r in found.orderBy("doc_id").select(listed(F.col(column)).alias("s")).collect()]


def noise(rng, words):
    return " ".join(rng.choice(words) + rng.choice(["", ".", ",", ":", "=", '"']) for _ in range(60))


def test_known_secrets_equal_a_plain_search(spark):
    rng = random.Random(1)
    words = ["token", "Secret", "api_key", "apikey", "=", ": x", "a1b2c3d4", "AKIA" + "Q7" * 9, "AKIA1", "deadbeef" * 3, "abc", "passwd", "é😀"]
    texts = [noise(rng, words) for _ in range(200)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for text in texts:
        known = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
        for k, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)), 1):
            known += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
        expected.append(",".join(s for *_, s in sorted(known)))
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert spans(found.withColumn("secrets", F.filter("secrets", lambda s: s["kind"] != "entropy")), "secrets") == expected


def test_random_strings_of_letters_and_after_dates_are_secrets(spark):
    texts = ["zQxLmPvTtKcWnBysRhGjUd", "2024-01-01-zQ9x4LmP0vTt7Kc2WnB8yR5s", "2024-01-01-2024-12-31-00", "averyordinarycompoundofwords",
             "path/to/some/ordinary/folder", "InternationalBusinessMachines"]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert spans(found, "secrets") == ["entropy:0:22", "entropy:0:35", "", "", "", ""]


def test_redaction_shows_no_secret_in_any_column(spark):
    docs = spark.createDataFrame([("token=abcdef123", "mine")], "text string, secrets string")
    assert [tuple(r) for r in secret_scan.redact_secrets(docs).collect()] == [("[assign]", "mine")]


def test_addresses_equal_a_plain_search(spark):
    rng = random.Random(2)
    texts = [".".join(rng.choice(["1", "0255", "256", "1000000001", "4294967297", "00000000007", "99"]) for _ in range(rng.randint(3, 9))) for _ in range(300)]
    expected = [",".join(f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", t)
                         if all(int(p) <= 255 for p in m[0].split("."))) for t in texts]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    kept = found.withColumn("personal", F.filter("personal", lambda s: s["kind"] == "ip"))
    assert spans(kept, "personal") == expected


def test_running_text_reveals_identifiers(spark):
    seeds = [f"Hello, my number is +1 988 555 {i:04}." for i in range(20)]
    long = "9" + "".join(random.Random(3).choices(string.ascii_uppercase + string.digits, k=90))
    texts = [*seeds, "And my number is QX-99120-7.", f"Yes, the number is {long}", "Room 99120 is free", "It weighs 99120 grams"]
    found = spans(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")), "personal")
    assert found[:20] == ["phone:20:35"] * 20
    assert found[20:] == ["identifier:17:27", f"identifier:19:{19 + len(long)}", "", ""]
