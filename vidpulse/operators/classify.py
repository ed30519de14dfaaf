"""Batched text classification with a pluggable model.

``model_factory`` is a picklable callable returning an object with
``logits(texts: list[str]) -> ndarray (n, labels)``. It is called once per
task, and texts are scored in Arrow batches inside ``mapInPandas``; blank
texts are not sent to the model and get the label ``empty`` with null
probabilities. Softmax and the top label are computed on the batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

EMPTY_LABEL = "empty"


def classify_text(df: DataFrame, text: str, model_factory: Callable, labels: Sequence[str],
                  batch_size: int = 256) -> DataFrame:
    """Input columns without ``text``, plus ``sentiment_<label>`` probabilities,
    ``sentiment_pred`` and ``sentiment_pred_score``."""
    keep = [c for c in df.columns if c != text]
    prob_cols = [f"sentiment_{lab}" for lab in labels]

    def run(batches):
        model = model_factory()
        for pdf in batches:
            texts = pdf[text].fillna("").astype(str)
            blank = (texts.str.strip() == "").to_numpy()
            probs = np.full((len(pdf), len(labels)), np.nan)
            idx = np.flatnonzero(~blank)
            for start in range(0, len(idx), batch_size):
                part = idx[start:start + batch_size]
                z = np.asarray(model.logits(texts.iloc[part].tolist()), dtype=float)
                z = z - z.max(axis=1, keepdims=True)
                e = np.exp(z)
                probs[part] = e / e.sum(axis=1, keepdims=True)
            out = pdf[keep].copy()
            for j, c in enumerate(prob_cols):
                out[c] = probs[:, j]
            top = np.where(blank, -1, np.nan_to_num(probs, nan=-1.0).argmax(axis=1))
            out["sentiment_pred"] = [EMPTY_LABEL if t < 0 else labels[t] for t in top]
            out["sentiment_pred_score"] = np.where(blank, np.nan, np.nanmax(np.where(blank[:, None], 0.0, probs), axis=1))
            yield out

    base = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    schema = base + ", " + ", ".join(f"`{c}` double" for c in prob_cols) + \
        ", sentiment_pred string, sentiment_pred_score double"
    return df.mapInPandas(run, schema)


class LexiconTextModel:
    """A bag-of-words model whose weights are word valences: logits for
    negative, neutral and positive from the summed negative and positive
    valence of the words, against a fixed neutral logit."""

    _token = re.compile(r"[\w']+", re.UNICODE)

    def __init__(self, valences: dict[str, float], neutral_logit: float = 1.0):
        self.valences = valences
        self.neutral_logit = neutral_logit

    def logits(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for i, t in enumerate(texts):
            vals = [self.valences.get(w.lower(), 0.0) for w in self._token.findall(t)]
            out[i, 0] = -sum(v for v in vals if v < 0)
            out[i, 1] = self.neutral_logit
            out[i, 2] = sum(v for v in vals if v > 0)
        return out


def lexicon_model_factory(valences: dict[str, float]) -> Callable[[], LexiconTextModel]:
    def factory() -> LexiconTextModel:
        return LexiconTextModel(valences)
    return factory

