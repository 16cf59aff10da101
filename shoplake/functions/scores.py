"""Age-band scoring: weight tables and the score expression.

Each factor maps a value to six weights, one per age band; a score is
``weight x rate`` rounded half up to three decimals, computed exactly in
decimal arithmetic and returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands, in the order of every weight tuple below.
BANDS = ["18_24", "25_29", "30_34", "35_39", "40_49", "50"]

# Device factor (rate 0.1): operating system name -> weights per band.
DEVICE_RATE = "0.1"
DEVICE_WEIGHTS = {
    "iOS": ("0.7", "0.6", "0.5", "0.4", "0.3", "0.2"),
    "Android": ("0.8", "0.7", "0.6", "0.5", "0.4", "0.3"),
}

# Search factor (rate 0.15): search-interest category -> weights; others score 0.
SEARCH_RATE = "0.15"
SEARCH_WEIGHTS = {
    "时尚与潮流": ("0.9", "0.7", "0.5", "0.3", "0.2", "0.1"),
    "性价比": ("0.2", "0.4", "0.6", "0.7", "0.8", "0.8"),
    "健康与养生": ("0.1", "0.2", "0.4", "0.6", "0.8", "0.7"),
    "家庭与育儿": ("0.1", "0.2", "0.4", "0.6", "0.8", "0.7"),
    "科技与数码": ("0.8", "0.6", "0.4", "0.3", "0.2", "0.1"),
    "学习与发展": ("0.4", "0.5", "0.6", "0.7", "0.8", "0.7"),
}
SEARCH_OTHER = ("0", "0", "0", "0", "0", "0")

# Time-of-day factor (rate 0.1): band of the order creation hour -> weights.
TIME_RATE = "0.1"
TIME_WEIGHTS = {
    "凌晨": ("0.2", "0.1", "0.1", "0.1", "0.1", "0.1"),
    "早晨": ("0.1", "0.1", "0.1", "0.1", "0.2", "0.3"),
    "上午": ("0.2", "0.2", "0.2", "0.2", "0.3", "0.4"),
    "中午": ("0.4", "0.4", "0.4", "0.4", "0.4", "0.3"),
    "下午": ("0.4", "0.5", "0.5", "0.5", "0.5", "0.4"),
    "晚上": ("0.8", "0.7", "0.6", "0.5", "0.4", "0.3"),
    "夜间": ("0.9", "0.7", "0.5", "0.3", "0.2", "0.1"),
}

# Price factor (rate 0.15): price band of the order amount -> weights.
PRICE_RATE = "0.15"
PRICE_WEIGHTS = {
    "低价商品": ("0.8", "0.6", "0.4", "0.3", "0.2", "0.1"),
    "中价商品": ("0.2", "0.4", "0.6", "0.7", "0.8", "0.7"),
    "高价商品": ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6"),
}

# Brand factor (rate 0.2): trademark name -> weights; any other non-empty name uses BRAND_OTHER.
BRAND_RATE = "0.2"
BRAND_WEIGHTS = {
    "TCL": ("0.2", "0.3", "0.4", "0.5", "0.6", "0.7"),
    "苹果": ("0.9", "0.8", "0.7", "0.7", "0.7", "0.5"),
    "联想": ("0.9", "0.8", "0.7", "0.7", "0.7", "0.5"),
    "小米": ("0.9", "0.8", "0.7", "0.7", "0.7", "0.5"),
    "欧莱雅": ("0.5", "0.6", "0.8", "0.8", "0.9", "0.2"),
    "香奈儿": ("0.3", "0.4", "0.6", "0.8", "0.9", "0.2"),
}
BRAND_OTHER = ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6")

# Category factor (rate 0.3): level-1 category name -> weights; other non-empty names use CATEGORY_OTHER.
CATEGORY_RATE = "0.3"
_CATEGORY_YOUNG = ("0.9", "0.8", "0.6", "0.4", "0.2", "0.1")
_CATEGORY_HOME = ("0.2", "0.4", "0.6", "0.8", "0.9", "0.7")
CATEGORY_WEIGHTS = {
    "数码": _CATEGORY_YOUNG,
    "手机": _CATEGORY_YOUNG,
    "电脑办公": _CATEGORY_YOUNG,
    "个护化妆": _CATEGORY_YOUNG,
    "服饰内衣": _CATEGORY_YOUNG,
    "家居家装": _CATEGORY_HOME,
    "图书、音像、电子书刊": _CATEGORY_HOME,
    "厨具": _CATEGORY_HOME,
    "鞋靴": _CATEGORY_HOME,
    "母婴": _CATEGORY_HOME,
    "汽车用品": _CATEGORY_HOME,
    "珠宝": _CATEGORY_HOME,
    "家用电器": _CATEGORY_HOME,
}
CATEGORY_OTHER = ("0.1", "0.2", "0.4", "0.5", "0.8", "0.9")

WEIGHT = "decimal(4,2)"


def _score(weight: Column, rate: str) -> Column:
    product = weight.cast(WEIGHT) * F.lit(rate).cast(WEIGHT)
    return F.round(product, 3).cast("double")


def band_scores(value: Column, weights: dict[str, tuple[str, ...]], rate: str, prefix: str,
                other: tuple[str, ...] | None = None, applies: Column | None = None) -> list[Column]:
    """Six score columns ``{prefix}_{band}`` for ``value``.

    A value outside ``weights`` uses ``other`` (null scores when ``other`` is
    None); rows where ``applies`` is false get null scores.
    """
    cols = []
    for i, band in enumerate(BANDS):
        w = None
        for name, ws in weights.items():
            cond = value == F.lit(name)
            w = F.when(cond, F.lit(ws[i])) if w is None else w.when(cond, F.lit(ws[i]))
        if other is not None:
            w = w.otherwise(F.lit(other[i]))
        score = _score(w, rate)
        if applies is not None:
            score = F.when(applies, score)
        cols.append(score.alias(f"{prefix}_{band}"))
    return cols


def non_empty(value: Column) -> Column:
    return value.isNotNull() & (value != "")
