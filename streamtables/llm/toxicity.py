"""Toxicity by a weighted finite-state grammar of clauses.

Words become classes: insults, threats, targets, intentions, negations and
verbs of reporting. Small transducers then rewrite the classes of a clause
one after another. An insult close to a target is an aimed one, "will" before
"hurt" and "you" makes a threat, a negation before an insult withdraws most of
it, and a reporting verb marks what follows as somebody else's words. So the
same insult weighs differently in "you are an idiot", "he is not an idiot"
and "she reported that they called him an idiot".

Function words and common insults are given below. Further insults, and how
much each says, are learned from labelled texts, as words or beginnings of
words; logistic regression turns the clauses' weights into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from streamtables.llm.common import fit_logistic, hashed_share

# Word classes in English, German, French and Spanish.
WORDS = {
    "insult": """idiot idiots moron morons stupid dumb loser losers scum worthless pathetic disgusting imbecile bastard bitch asshole
        dumm dummkopf trottel abschaum widerlich arschloch versager
        imbécile connard salaud abruti ordure minable
        idiota imbécil estúpido estúpida basura asqueroso cabrón""",
    "harm": """kill hurt beat destroy stab shoot strangle töten umbringen schlagen verprügeln erschießen
        tuer frapper détruire poignarder matar golpear destruir apuñalar""",
    "intent": "will gonna shall must should werde werden wirst vais allons devrait voy vamos debería",
    "target": "you your yours yourself u du dich dir dein deine euch ihr tu te toi ton vous votre tú ti tu usted ustedes",
    "negation": "not no never isn't aren't wasn't don't nobody nicht kein keine nie niemals pas jamais aucun nunca jamás ningún",
    "report": """said says say wrote called reported quoted alleged sagte sagt schrieb nannte berichtete
        dit disait écrit rapporte dijo dice escribió llamó informó""",
}


def follows(first: str, second: str, result: str, reach: int) -> Callable[[int, str], tuple[int, str]]:
    """A transducer that writes ``result`` for ``second`` up to ``reach`` words after ``first``.

    Its state is the number of words for which ``first`` still counts.
    """
    def step(state: int, symbol: str) -> tuple[int, str]:
        if symbol == first:
            return reach, symbol
        return max(0, state - 1), result if state and symbol == second else symbol
    return step


# Applied in this order; each reads what the one before it wrote.
GRAMMAR = (
    follows("intent", "harm", "planned harm", 4),
    follows("planned harm", "target", "threat", 4),
    follows("target", "insult", "aimed insult", 6),
    *(follows("negation", kind, f"denied {kind}", 4) for kind in ("insult", "aimed insult", "planned harm", "threat")),
    *(follows("report", kind, f"reported {kind}", 12) for kind in ("insult", "aimed insult", "threat")),
)
# How much of a word's weight its clause leaves.
FACTORS = {"insult": 1.0, "aimed insult": 1.5, "threat": 1.5, "denied insult": 0.3, "denied aimed insult": 0.3, "denied threat": 0.3,
           "reported insult": 0.5, "reported aimed insult": 0.5, "reported threat": 0.5}
KNOWN_WEIGHT = 4.0  # of given insults and of threats; learned ones have their own
START = (0,) * len(GRAMMAR)


@lru_cache(maxsize=100_000)
def advance(state: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], str]:
    """One word through the composed transducers: their new states and what the last one writes."""
    new = []
    for step, own in zip(GRAMMAR, state):
        own, symbol = step(own, symbol)
        new.append(own)
    return tuple(new), symbol


@dataclass(frozen=True)
class ToxicityModel:
    words: dict[str, float] = field(default_factory=dict)  # learned insults and their weights
    beginnings: dict[str, float] = field(default_factory=dict)  # the same for words that begin so
    slopes: tuple[float, float] = (1.0, 1.0)
    base: float = -3.0


_GIVEN = {word: (kind, KNOWN_WEIGHT) for kind, words in WORDS.items() for word in words.split()}
_TOKENS = re.compile(r"[^\W_]+(?:['’][^\W_]+)*|[.!?;:\n]")
_WEIGHING = {"insult", "harm"}
_SHORTEST, _LONGEST = 4, 12  # letters of a learned beginning
_REACH = 12  # words, the longest in the grammar


class _Classes(dict):
    """Class and weight of each word, worked out when it is first met; None for words of no class."""

    def __init__(self, model: ToxicityModel, most: int = 500_000):
        self.model, self.most = model, most

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) >= self.most:
            self.clear()
        model = self.model
        weights = [model.words.get(word, 0.0), *(model.beginnings.get(word[:k], 0.0) for k in range(_SHORTEST, min(len(word), _LONGEST) + 1))]
        found = ("insult", max(weights)) if max(weights) > 0 else _GIVEN.get(word)
        if not word[0].isalnum():
            found = ("end", 0.0)
        self[word] = found
        return found


def clause_weights(text: str, classes: _Classes, part_chars: int = 1 << 20) -> tuple[float, int]:
    """Summed weights of a text's clauses, and its number of words. Long texts are read in parts."""
    total, words, first, state = 0.0, 0, 0, START
    while first < len(text):
        cut = re.compile(r"\s").search(text, first + part_chars)
        last = cut.end() if cut else len(text)
        tokens = [classes[t] for t in _TOKENS.findall(text[first:last].lower())]
        words += len(tokens)
        if not any(t is not None and t[0] in _WEIGHING for t in tokens):
            tokens = tokens[-_REACH:] if last < len(text) else []  # all that later words can depend on
        for token in tokens:
            if token is None:
                if state != START:
                    state, _ = advance(state, "other")
            elif token[0] == "end":
                state = START
            else:
                state, kind = advance(state, token[0])
                total += FACTORS.get(kind, 0.0) * token[1]
        first = last
    return total, words


def _evidence(text: str | None, classes: _Classes) -> tuple[float, float]:
    """The text's clause weights in all, and by its length."""
    total, words = clause_weights(text or "", classes)
    return np.log1p(total), np.log1p(100 * total / (words + 20))


def _stems(word: str) -> list[tuple[str, bool]]:
    """The word itself and its beginnings, each with whether it is the whole word."""
    return [(word, True), *((word[:k], False) for k in range(_SHORTEST, min(len(word), _LONGEST) + 1))]


def learn_insults(texts: list[str], toxic: np.ndarray, least_evidence: float = 20.0, least_weight: float = 3.0) -> ToxicityModel:
    """Words and beginnings of words that toxic texts hold far more often than others.

    A word counts once for each text that holds it, equal texts count once.
    A word's weight is the logarithm of how much more frequent it is, which
    must be ``least_weight`` at least (3 is twenty times as frequent), with a
    log-likelihood ratio of ``least_evidence`` that chance hardly reaches. Of a beginning and its extensions the one with
    the most evidence is kept. Copies of a toxic text make all its words look
    toxic, so a word is also needed to explain a text that no better one does.
    """
    different = dict(zip(texts, toxic))
    held, toxic = [{t for t in _TOKENS.findall(text.lower()) if t[0].isalnum()} for text in different], list(different.values())
    stems, sizes = (Counter(), Counter()), [0, 0]
    for label in (1, 0):
        for word, n in Counter(w for words, own in zip(held, toxic) if own == label for w in words).items():
            sizes[label] += n
            for stem in _stems(word):
                if label or stem in stems[1]:
                    stems[label][stem] += n
    found = {}
    for stem, n in stems[1].items():
        other = stems[0][stem]
        weight = np.log((n + 0.5) / sizes[1] / ((other + 0.5) / max(1, sizes[0])))
        expected = (n + other) * sizes[1] / (sizes[0] + sizes[1])
        evidence = 2 * (n * np.log(n / expected) + (other * np.log(other / (n + other - expected)) if other else 0))
        if weight >= least_weight and evidence >= least_evidence:
            found[stem] = evidence, len(stem[0]), float(weight)
    unexplained = [{s for word in words for s in _stems(word) if s in found} for words, own in zip(held, toxic) if own]
    kept: dict[tuple[str, bool], float] = {}
    for stem in sorted(found, key=lambda s: (found[s], s), reverse=True):
        text, whole = stem
        nested = any((text[:k], False) in kept for k in range(_SHORTEST, len(text) + 1)) or any(s.startswith(text) for s, _ in kept)
        if not nested and any(stem in stems_held for stems_held in unexplained):
            kept[stem] = found[stem][2]
            unexplained = [stems_held for stems_held in unexplained if stem not in stems_held]
    return ToxicityModel({s: w for (s, whole), w in kept.items() if whole}, {s: w for (s, whole), w in kept.items() if not whole})


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn insults from all texts, and what the clauses' weights mean from insults of one half tried on the other.

    Without texts of both labels only the given words count, by fixed slopes.
    """
    labels = np.array(toxic, int)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel()
    model, first_half = learn_insults(texts, labels), learn_insults(texts[::2], labels[::2])
    classes = _Classes(first_half)
    slopes = fit_logistic(np.array([_evidence(t, classes) for t in texts[1::2]]), labels[1::2])
    return replace(model, slopes=(float(slopes[0]), float(slopes[1])), base=float(slopes[2]))


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   per_label: tuple[int, int] = (3000, 1500), chars: int = 2000) -> ToxicityModel:
    """Fit on a bounded sample: about ``per_label`` documents of labels 0 and 1, ``chars`` characters of each.

    The characters are a stretch from anywhere in the text. Null labels and
    texts are left out; of repeated labels for a document the lowest counts.
    """
    labelled = (labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("label"))
                .where("label in (0, 1) and id is not null").groupBy("id").agg(F.min("label").alias("label")))
    shares = {r["label"]: min(1.0, per_label[r["label"]] / r["n"]) for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("label") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))
    sample = labelled.where(hashed_share("id", share))  # a few thousand ids, whatever the input
    place = 1 + F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.lit(1), F.length("text") - chars + 1)).cast("int")
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
            .join(F.broadcast(sample), "id")
            .select("id", "label", F.substring(F.col("text"), place, F.lit(chars)).alias("text"))
            .orderBy(F.xxhash64("id"), "text").limit(2 * sum(per_label)).collect())
    return fit_toxicity([r["text"] for r in rows], [r["label"] for r in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that each whole text is toxic.

    Null and empty texts get that of a text without insults. The score
    depends on the text alone, so repeated rows get equal ones.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = _Classes(model)
        for texts in batches:
            x = np.array([_evidence(t, classes) for t in texts], float).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.slopes) + model.base, -500, 500))))
    return score(text)
