"""Text encoders and the ML ``Transformer`` that applies them.

An encoder is described by a small JSON spec that is saved with the model, so
scoring always embeds text the way training did. One kind exists:

* ``hashed-tokens``: a bag of white-space-separated tokens hashed into
  ``width`` slots (slot = first 8 hex digits of the token's MD5, as an
  integer, modulo ``width``). It is pure Spark SQL and needs no model files.
  It is the stand-in encoder for tests and for machines without a pretrained
  language model. With ``"uncased": true`` texts are lower-cased first, with
  Turkish ``I``/``İ`` mapped to ``ı``/``i``.

A null text is embedded as an empty text, so callers decide what a null means.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.columns import WHITE_SPACE_CLASS

HASHED_TOKENS = {"kind": "hashed-tokens", "width": 256}


def hashed_token_slots(text: Column, width: int) -> Column:
    """Slot of every white-space-separated token of ``text``."""
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE_CLASS}+"), lambda t: t != F.lit(""))
    return F.transform(tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"), F.lit(width)))


def uncased(text: Column) -> Column:
    """Lower-case with the Turkish dotted and dotless I mapping, JVM-side."""
    return F.lower(F.translate(text, "Iİ", "ıi"))


def hashed_token_counts(df: DataFrame, text: str, out: str, width: int = 256, lower: bool = False) -> DataFrame:
    """Adds ``out``: a sparse vector of token counts per slot.

    Slots are named ``"0"`` .. ``"width-1"`` and counted by a count vectorizer
    whose vocabulary is exactly those names in order, so slot ``i`` is vector
    index ``i``; the count is a hash-map lookup per token, in the JVM.
    """
    source = uncased(F.col(text)) if lower else F.col(text)
    slots = F.transform(hashed_token_slots(source, width), lambda s: s.cast("string"))
    vectorizer = CountVectorizerModel.from_vocabulary([str(i) for i in range(width)], inputCol="__slots", outputCol=out)
    return vectorizer.transform(df.withColumn("__slots", slots)).drop("__slots")


def embed_vectors(df: DataFrame, text: str, out: str, spec: dict) -> DataFrame:
    """Adds ``out``: the ML vector of ``text`` under an encoder spec."""
    kind = spec.get("kind")
    if kind == "hashed-tokens":
        return hashed_token_counts(df, text, out, int(spec.get("width", 256)), bool(spec.get("uncased", False)))
    raise ValueError(f"unknown encoder kind {kind!r}")


def embed_arrays(df: DataFrame, text: str, out: str, spec: dict) -> DataFrame:
    """Adds ``out``: the embedding of ``text`` as ``array<double>``."""
    return embed_vectors(df, text, out, spec).withColumn(out, vector_to_array(F.col(out)))


class TextEmbedder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Embed a text column into an ML vector column with a saved encoder spec.

    With ``normalize`` the text is first fully normalised (white space,
    NFKC, combining marks, Turkish case folding); a text whose normalisation
    fails is embedded as it was. Both settings are saved with the model.
    """

    encoder = Param(Params._dummy(), "encoder", "JSON spec of the text encoder", typeConverter=TypeConverters.toString)
    normalize = Param(Params._dummy(), "normalize", "normalise text before embedding", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(
        self, inputCol: str = "tweet", outputCol: str = "features", encoder: str | None = None, normalize: bool = False
    ):
        super().__init__()
        self._setDefault(inputCol="tweet", outputCol="features", encoder=json.dumps(HASHED_TOKENS), normalize=False)
        self._set(**self._input_kwargs)

    def spec(self) -> dict:
        return json.loads(self.getOrDefault(self.encoder))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = self.getInputCol()
        if not self.getOrDefault(self.normalize):
            return embed_vectors(dataset, text, self.getOutputCol(), self.spec())
        from postsift.functions.unicode import normalize_text_struct

        normalized = dataset.withColumn("__normalized", normalize_text_struct(text)["text"])
        return embed_vectors(normalized, "__normalized", self.getOutputCol(), self.spec()).drop("__normalized")
