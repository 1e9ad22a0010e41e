"""Language of texts in two steps: first the language family, then linear support vector
machines, one for each pair of languages, vote within the family.

Close languages share most letter sequences. A model that separates only them can spend all
its weight on what tells them apart, and telling families apart first is easy.

The machines learn from every labelled text: the texts are dealt into groups that fit in memory,
each group fits machines of its own in parallel, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.linear import fit_hinge, logistic
from marketlake.llm.text import encoded, slices

#: Families of written languages. A language that is missing here is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa"),
    "semitic": ("ar", "he", "mt"),
}
UNDETERMINED = "und"
#: Letter sequences are hashed to so many features.
FEATURES = 4096
#: Texts of each language in one group, on average. More texts make more groups.
ROWS_PER_LANGUAGE = 150
#: Fitted numbers are added up as integers of this fraction, so that their order doesn't matter.
FRACTION = 1 << 24
#: Short texts say little about how well they fit a language. They count as if they had so many
#: average features besides their own.
AVERAGE_FEATURES = 40
#: A text is in no language if it fits worse by MARGIN than all but this share of held-out texts.
WORST, MARGIN = 0.01, 3.0

_LOWER = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 97 or 122 < b < 128 else b for b in range(256)], np.uint32)
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def _features(data: np.ndarray) -> np.ndarray:
    """Feature numbers of each run of two and of three letters; what is no letter is a space."""
    b = _LOWER[data]
    if len(b) < 3:
        b = np.pad(b, (0, 3 - len(b)), constant_values=32)
    pairs = b[:-2] * np.uint32(256) + b[1:-1]
    triples = pairs * np.uint32(256) + b[2:]
    both = np.stack([pairs * np.uint32(2654435761), triples * np.uint32(2246822519)], 1)
    return both >> np.uint32(20)


def _frequencies(texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """How often each text, one a row, shows each feature."""
    out = np.empty((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        found = _features(np.frombuffer(text.as_py().encode(), np.uint8)).ravel()
        row[:] = np.bincount(found, minlength=FEATURES) / len(found)
    return out


@dataclass
class LanguageModel:
    """For each pair of classes, the weights whose sum is positive for the first one. For each
    language, the logarithm of how often its texts show each feature, less the average of that."""

    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 0), np.float32))
    intercepts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    profiles: dict[str, np.ndarray] = field(default_factory=dict)

    def predict(self, margins: np.ndarray) -> tuple[str, float]:
        """The winner among families, then among its languages; the score is the product of
        how clearly each won against its closest rival."""
        family, sure = self._vote(list(self.languages), margins)
        language, surer = self._vote(self.languages[family], margins)
        return language, sure * surer

    def _vote(self, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        if len(names) == 1:
            return names[0], 1.0
        wins = {n: [0, np.inf] for n in names}
        for (a, b), margin in zip(self.pairs, margins):
            if a in wins and b in wins:
                winner = a if margin > 0 else b
                wins[winner][0] += 1
                wins[winner][1] = min(wins[winner][1], abs(margin))
        best = max(names, key=lambda n: (*wins[n], n))
        return best, float(logistic(np.array(2 * wins[best][1])))


def _dealt(rows: DataFrame, counts: dict[str, int], per_language: int) -> DataFrame:
    """Every distinct text of `rows` with the number of its group. Texts of a rare language are in
    several groups, so that each group knows all languages; `first` is true in one of them.

    Texts move between tasks once. Those with very many copies are reduced to one before, so that
    no task gets all copies; there are fewer than 1,000 of them."""
    groups = -(-sum(counts.values()) // (per_language * len(counts)))
    strides = {language: min(groups, -(-2 * n // per_language)) for language, n in counts.items()}
    stride = F.create_map(*(F.lit(v) for pair in strides.items() for v in pair))[F.col("lang")]
    marked = rows.withColumn("mark", F.xxhash64("text"))
    copies = marked.groupBy("mark").count()
    often = [r[0] for r in copies.where(F.col("count") > max(100, rows.count() // 1000)).select("mark").collect()]
    if often:
        hot = F.col("mark").isin(often)
        marked = marked.where(~hot).unionByName(marked.where(hot).dropDuplicates(["lang", "text"]))
    own = F.pmod("mark", stride).cast("int")
    dealt = marked.select("*", own.alias("own"), F.explode(F.sequence(own, F.lit(groups - 1), stride)).alias("group"))
    dealt = dealt.select("lang", "text", "mark", "group", (F.col("own") == F.col("group")).alias("first"))
    return dealt.repartition("group").dropDuplicates(["group", "lang", "text", "mark", "first"])


def train(labelled: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on every distinct text of each value of `lang`, in groups of about `per_language` texts a
    language; rows with a null text or lang are left out. Needs the columns text and lang only.
    Without any row, every text is `und`. The number of languages must be small."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = dict(sorted(map(tuple, rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())))
    families: dict[str, list[str]] = {}
    for language in counts:
        # the prefix keeps a family apart from a language of the same name
        families.setdefault(f"family {family_of(language)}", []).append(language)
    model = LanguageModel(families)
    if not counts:
        return model
    members = families | {language: [language] for language in counts}
    model.pairs = [pair for names in (list(families), *families.values()) for pair in combinations(names, 2)]
    pairs, languages, scale = model.pairs, list(counts), np.float32(100)

    def fit(group: pa.Table) -> pa.Table:
        """Weights and intercept of each pair, then summed frequencies and number of texts of each language."""
        group = group.sort_by([("mark", "ascending"), ("lang", "ascending"), ("text", "ascending")])
        x = _frequencies(group["text"])
        x *= scale
        given, first = np.array(group["lang"].to_pylist(), object), group["first"].to_numpy()
        found = {}
        for part, (a, b) in enumerate(pairs):
            side = np.isin(given, members[a]).astype(np.float32) - np.isin(given, members[b])
            if side.min() < 0 < side.max():
                w, b0 = fit_hinge(x, side)
                found[part] = np.append(w * scale, b0)
        for part, language in enumerate(languages, len(pairs)):
            texts = ((given == language) & first).astype(np.float32)
            found[part] = np.append(texts @ x / scale, texts.sum())
        values = np.rint(np.concatenate(list(found.values())) * FRACTION).astype(np.int64)
        parts = np.repeat(np.array(list(found), np.int32), FEATURES + 1)
        return pa.table({"part": parts, "feature": np.tile(np.arange(FEATURES + 1, dtype=np.int32), len(found)), "value": values})

    fitted = _dealt(rows, counts, per_language).groupBy("group").applyInArrow(fit, "part int, feature int, value long")
    summed = fitted.groupBy("part", "feature").agg(F.sum("value").alias("value"), F.count("value").alias("n")).toArrow()
    part, feature, value, n = (summed[c].to_numpy() for c in ("part", "feature", "value", "n"))
    sums, groups = np.zeros((len(pairs) + len(languages), FEATURES + 1)), np.ones((len(pairs) + len(languages), 1))
    sums[part, feature], groups[part, 0] = value / FRACTION, n
    means = sums[: len(pairs)] / groups[: len(pairs)]
    model.weights, model.intercepts = means[:, :-1].T.astype(np.float32), means[:, -1]
    for language, total in zip(languages, sums[len(pairs) :]):
        usual = (total[:-1] / total[-1]).astype(np.float32)
        rarity = np.log(usual + np.float32(1e-6))
        model.profiles[language] = rarity - usual @ rarity
    return model


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict(text: Column | str, model: LanguageModel) -> Column:
    """A struct of `lang`, `score` (0 to 1) and `fit` per text, read whole. The score says how
    clearly the language won against others. The fit is about 0 for a usual text of that language
    and falls with letter sequences that are rare in it. A null text and one without any letter
    are `und` with score 0 and no fit."""

    def scored(texts: pa.Array) -> pa.Array:
        langs, scores, fits = [], [], []
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            data, starts = encoded(part["text"])
            ascii_letters = np.r_[0, np.cumsum(_LETTER[data])]
            for i in range(part.num_rows):
                begin, end = starts[i], starts[i + 1]
                if not model.languages or ascii_letters[end] == ascii_letters[begin] and not _has_letter(part["text"][i].as_py()):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    fits.append(None)
                    continue
                found = np.bincount(_features(data[begin:end]).ravel(), minlength=FEATURES).astype(np.float32)
                lang, score = model.predict(found @ model.weights / found.sum() + model.intercepts)
                langs.append(lang)
                scores.append(score)
                fits.append(float(found @ model.profiles[lang] / (found.sum() + AVERAGE_FEATURES)))
        columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "fit"])

    return F.arrow_udf(scored, "lang string, score double, fit double")(text)


def keep_recognised(docs: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """The rows of `docs` whose text is in a language of their own labels; columns stay as they are.

    Null texts and texts without letters go, and so do texts that fit the language predicted for
    them worse by MARGIN than nearly all held-out labelled texts do, so a few wrong labels change
    nothing. Every labelled text takes part: three quarters in the model, the rest in that limit. Without labels there is nothing to compare with, and every text with a letter stays.
    Repeated rows stay or go together."""
    held_out = F.pmod(F.xxhash64("text", F.lit("held out")), F.lit(4)) == 0
    model = train(docs.where(~held_out), per_language)
    tested = docs.where(held_out & F.col("lang").isNotNull())
    fits = tested.select("lang", F.xxhash64("text").alias("mark"), F.round(predict("text", model)["fit"], 2).alias("fit"))
    # rounded fits take few values, so their exact percentile needs little memory
    counts = fits.where("fit is not null").distinct().groupBy("fit").count()
    usual = counts.agg(F.percentile("fit", WORST, F.col("count"))).head()[0]
    if usual is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predict("text", model)["fit"] >= usual - MARGIN)
