"""Jobs on span counts and contamination compared with brute force, every column, on small made-up documents."""

import hashlib
import re

import pytest

from adtrail.llm import jobs
from adtrail.session import new_work_path

# Made-up contacts and secrets.
TEXTS = {
    1: "Call +1 (243) 555-5526 or +44 20 7946 0958, mail a.b@mail.example.com, host 10.0.0.1 and 300.1.1.1",
    2: "é card 4111 1111 1111 1111 token=abcdef password: 'hunter22' AKIA" + "A" * 16 + " " + "f" * 24, 3: None, 4: "", 5: "nothing here",
    6: "x@y.zz x@y.zz 1.2.3.4 secret = abc", 7: "api_key=0123456789abcdef0123456789abcdef",
}
PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SECRETS = {"assign": r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", "access": r"AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match[0])
    return {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else True, "card": 12 <= len(digits) <= 19 and _luhn(digits),
            "phone": 9 <= len(digits) <= 15, "assign": kind == "assign" and len(match[2]) >= 6, "access": len(match[0]) >= 20, "hex": len(match[0]) >= 24}[kind]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_path(spark, "test_jobs")
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("job, rules", [(jobs.document_personal_data, PERSONAL), (jobs.document_secrets, SECRETS)])
def test_span_counts_and_digests(spark, folder, job, rules):
    found = {r.doc_id: r for r in job(spark, folder).collect()}
    assert set(found) == set(TEXTS)
    for key, text in TEXTS.items():
        spans = sorted((m.start(), place, m.end(), kind) for place, (kind, rule) in enumerate(rules.items()) for m in re.finditer(rule, text or "") if _valid(kind, m))
        for kind in rules:
            assert found[key][f"n_{kind}"] == sum(s[3] == kind for s in spans), (key, kind)
        written = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert found[key].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(found[key].spans.split(",")) | {""}
