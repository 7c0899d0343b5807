"""Drug properties used in traditional Chinese medicine.

A property file may have fewer or more properties than the standard set. Tables store them in a
`features` array, with the file's feature count recorded as `width` in the column metadata.
"""

from pyspark.sql import Column, DataFrame

# Popup section -> property -> popup label, in the column order of the property file.
SECTIONS = {
    "氣": {
        "qi_hot": "熱",
        "qi_warmth": "溫",
        "qi_fair": "平",
        "qi_coolness": "涼",
        "qi_cold": "寒",
    },
    "味": {
        "flavor_pungency": "辛",
        "flavor_sweetness": "甘",
        "flavor_sourness": "酸",
        "flavor_bitterness": "苦",
        "flavor_saltiness": "鹹",
    },
    "經絡": {
        "meridian_liver": "肝",
        "meridian_heart": "心",
        "meridian_spleen": "脾",
        "meridian_lung": "肺",
        "meridian_kidney": "腎",
        "meridian_gb": "膽",
        "meridian_si": "小腸",
        "meridian_li": "大腸",
        "meridian_st": "胃",
        "meridian_ub": "膀胱",
        "meridian_peri": "心包",
        "meridian_te": "三焦",
    },
}
MECHANISM_SECTION = "作用"

FEATURES = [feature for section in SECTIONS.values() for feature in section]
QI_KINDS = [feature.removeprefix("qi_") for feature in SECTIONS["氣"]]

# The languages of the translation file, in column order.
TRANSLATIONS = ["latin", "pinyin", "kampo"]


def feature_names(width: int) -> list[str]:
    """Return `width` feature names: the standard names first, then `feature_23` and so on."""
    return [
        *FEATURES[:width],
        *(f"feature_{n + 1}" for n in range(len(FEATURES), width)),
    ]


def alias_as_features(values: Column, width: int) -> Column:
    """Alias an array as `features` and record the source file's width in the column metadata."""
    return values.alias("features", metadata={"width": width})


def get_feature_width(df: DataFrame) -> int:
    """Return the width from the `features` metadata, falling back to the maximum array size."""
    metadata_width = df.schema["features"].metadata.get("width")
    max_size_expr = "nvl(max(array_size(features)), 0)"
    return (
        df.selectExpr(max_size_expr).first()[0]
        if metadata_width is None
        else metadata_width
    )


def feature_columns(width: int) -> list[str]:
    """Return SQL expressions that expand the `features` array into one column per property."""
    return [
        f"get(features, {index}) AS {name}"
        for index, name in enumerate(feature_names(width))
    ]
