"""Personal data in texts: fixed patterns, and weakly supervised spans beside them.

Everything runs as DataFrame expressions.  Emails, addresses of machines,
payment cards and phone numbers follow fixed rules.  For secrets, identity
numbers and titled names no rule is reliable alone: several labelers vote on
each candidate, expectation-maximisation estimates from all votes how far each
labeler can be trusted, and a logistic classifier trained on the resulting
probabilities decides.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.texts import id_and_text

# Lookbehinds start a match only where a run starts, and possessive repeats
# never back up: both leave the matches as they are and keep the time linear.
_LOCAL = r"[A-Za-z0-9._%+-]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

#: Pattern of each kind with fixed rules, in the order in which kinds are listed.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: A character that every match of the kind has; texts without it need no search.
_SIGNS = {"email": "@", "phone": "+"}

#: Pattern of the candidates of each kind that the labelers vote on.
CANDIDATE_PATTERNS = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
    "id_number": r"(?<![A-Za-z0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,15})(?![A-Za-z0-9-])",
    "person": r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?",
}

KINDS = [*BASE_PATTERNS, *CANDIDATE_PATTERNS]

#: Words that announce a value of the kind (gazetteer) and other signs before it (context).
_ANNOUNCED = (
    r"(?i)(?:token|secret|password|passwd|pwd|api.?key|key|auth|bearer|credential|ssn|social security|iban|passport|"
    r"account|name|contact|dear|signed|hello)\W{0,6}$"
)
_CONTEXT = r"(?:[=:]\s*[\"']?|[\"'(]|\b(?:is|ist|est|es|by|von|par|por)\s)$"
_SHAPES = (
    r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?:sk|pk|ghp|gho|xox.|AKIA).*|(?=.*[a-z])(?=.*[A-Z]).*[0-9].*|"
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]+|\w+\.? \S+ \S+)$"
)

LABELERS = ("shape", "gazetteer", "context", "digits")


def _starts(parts: Column) -> Column:
    """Where each match starts: the sum of the gaps and matches before it.

    Sums go over blocks of about the square root of the number of matches, so
    that a text with very many matches doesn't cost the square of them.
    """
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, e: s + e.gap + e.size)

    def summed(all_parts: Column) -> Column:
        block = F.ceil(F.sqrt(F.size(all_parts))).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / block).cast("int")),
            lambda b: total(F.slice(all_parts, F.lit(1), b * block)),
        )
        return F.element_at(F.transform(F.array(blocks), lambda before: F.transform(
            all_parts,
            lambda e, i: F.struct(
                (F.get(before, F.floor(i / block).cast("int"))
                 + total(F.slice(all_parts, F.floor(i / block).cast("int") * block + 1, i % block)) + e.gap).alias("start"),
                e.size.alias("size"), e.match.alias("match"), e.before.alias("before"),
            ),
        )), 1)

    return F.element_at(F.transform(F.array(parts), summed), 1)


def _matches(text: Column, pattern: str, sign: str = "") -> Column:
    """Every match with its start and size in code points and the 40 characters before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(
        F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("match"),
            F.substring(gap, -40, 40).alias("before"))),
        lambda e: e.match.isNotNull(),
    )
    return F.when(text.contains(sign) & F.regexp_like(text, F.lit(pattern)), _starts(parts))


def _luhn(match: Column) -> Column:
    digits = F.translate(match, " -", "")
    n = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(F.translate(match, " -", ""), i, F.lit(1))) - 48
        doubled = digit * 2
        return F.when((n - i) % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit)

    return n.between(14, 19) & (F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda s, i: s + value(i)) % 10 == 0)


def _valid(kind: str, e: Column) -> Column:
    match = e.match
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$"))
    if kind == "card":
        return _luhn(match)
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(10, 15)
    return F.lit(True)


def _span(kind: str, e: Column) -> Column:
    return F.struct(e.start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (e.start + e.size).alias("end"),
                    F.lit(kind).alias("kind"))


def _votes(kind: str, e: Column) -> list[Column]:
    digits = F.length(F.regexp_replace(e.match, "[^0-9]", ""))
    return [
        F.regexp_like(e.match, F.lit(_SHAPES)).cast("int"),
        F.regexp_like(e.before, F.lit(_ANNOUNCED)).cast("int"),
        F.regexp_like(e.before, F.lit(_CONTEXT)).cast("int"),
        (digits * 5 >= e.size).cast("int"),
    ]


def _is_real(weights: dict[str, float], kind: str, e: Column) -> Column:
    margin = F.lit(weights["bias"] + weights[kind])
    for name, vote in zip(LABELERS, _votes(kind, e)):
        margin = margin + vote * weights[name]
    return margin > 0


def _pattern_key(kind: str, e: Column) -> Column:
    """Kind and votes of a candidate as one string, such as ``secret:1011``."""
    return F.concat(F.lit(f"{kind}:"), *[v.cast("string") for v in _votes(kind, e)])


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def estimate_reliabilities(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that candidates with the given votes are real, by expectation-maximisation.

    ``counts`` has the number of candidates for each ``kind:votes``.  Each
    labeler has one rate of voting yes on real candidates and one on others;
    both start from a mild trust in every labeler and keep a weak prior.
    """
    real = {k: (k.split(":")[1].count("1") + 0.5) / (len(LABELERS) + 1) for k in counts}
    for _ in range(rounds):
        kinds = {k.split(":")[0] for k in counts}
        share = {kind: (1 + sum(n * real[k] for k, n in counts.items() if k.startswith(f"{kind}:")))
                 / (2 + sum(n for k, n in counts.items() if k.startswith(f"{kind}:"))) for kind in kinds}
        yes = []
        for i in range(len(LABELERS)):
            voted = {k: k.split(":")[1][i] == "1" for k in counts}
            on_real = (8 + sum(n * real[k] for k, n in counts.items() if voted[k])) / (10 + sum(n * real[k] for k, n in counts.items()))
            on_other = (2 + sum(n * (1 - real[k]) for k, n in counts.items() if voted[k])) / (10 + sum(n * (1 - real[k]) for k, n in counts.items()))
            yes.append((on_real, on_other))
        for k in counts:
            kind, votes = k.split(":")
            odds = math.log(share[kind] / (1 - share[kind]))
            for v, (a, b) in zip(votes, yes):
                odds += math.log(a / b) if v == "1" else math.log((1 - a) / (1 - b))
            real[k] = _sigmoid(odds)
    return real


def train_span_classifier(counts: dict[str, int], real: dict[str, float], steps: int = 400) -> dict[str, float]:
    """Weights of a logistic classifier of votes and kind, trained on estimated probabilities."""
    names = ["bias", *LABELERS, *CANDIDATE_PATTERNS]
    rows = [([1.0, *map(float, k.split(":")[1]), *(float(k.startswith(f"{c}:")) for c in CANDIDATE_PATTERNS)], n, real[k])
            for k, n in counts.items()]
    total = sum(counts.values()) or 1
    w = [-2.0] + [1.5] * len(LABELERS) + [0.0] * len(CANDIDATE_PATTERNS)
    for _ in range(steps):
        gradient = [1e-3 * x for x in w]
        for x, n, y in rows:
            error = _sigmoid(sum(a * b for a, b in zip(w, x))) - y
            gradient = [g + n / total * error * a for g, a in zip(gradient, x)]
        w = [a - g for a, g in zip(w, gradient)]
    return dict(zip(names, w))


def learn_span_classifier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, float]:
    """Count the votes on all candidates of all documents and train on them.

    Only the counts of the vote combinations reach the driver: at most 16 for
    each kind, however large the corpus.
    """
    texts = id_and_text(docs, id_col, text_col)
    keys = F.concat(*[
        F.coalesce(F.transform(_matches(F.col("text"), p), partial(_pattern_key, kind)), F.array().cast("array<string>"))
        for kind, p in CANDIDATE_PATTERNS.items()
    ])
    counted = texts.select(F.explode(keys).alias("votes")).groupBy("votes").count()
    counts = {r["votes"]: r["count"] for r in counted.collect()}
    return train_span_classifier(counts, estimate_reliabilities(counts))


def personal_spans(text: Column, weights: dict[str, float]) -> Column:
    """Every span in a text as an array of ``start, rank, end, kind``.

    The order is by start, then by kind in the order of ``KINDS``; positions
    are code points, the end exclusive.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = [F.filter(_matches(text, p, _SIGNS.get(kind, "")), partial(_valid, kind)) for kind, p in BASE_PATTERNS.items()]
    found += [F.filter(_matches(text, p), partial(_is_real, weights, kind)) for kind, p in CANDIDATE_PATTERNS.items()]
    spans = [F.coalesce(F.transform(matches, partial(_span, kind)), none) for kind, matches in zip(KINDS, found)]
    return F.array_sort(F.concat(*spans))


def find_personal_data(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` of every document; a null or empty text has no spans."""
    return id_and_text(docs, id_col, text_col).select("doc_id", personal_spans(F.col("text"), weights).alias("spans"))


def mask_text(text: Column, weights: dict[str, float]) -> Column:
    """The text with each span of personal data replaced by its kind in angle
    brackets; a span that begins inside an earlier one goes with it."""

    def masked(spans: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            fresh = F.concat(state.out, F.substring(text, state["at"] + 1, span.start - state["at"]), F.lit("<"), span.kind, F.lit(">"))
            return F.struct(
                F.greatest(state["at"], span.end).alias("at"),
                F.when(span.start >= state["at"], fresh).otherwise(state.out).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(spans, start, step, lambda s: F.concat(s.out, F.substring(text, s["at"] + 1, F.length(text))))

    return F.element_at(F.transform(F.array(personal_spans(text, weights)), masked), 1)
