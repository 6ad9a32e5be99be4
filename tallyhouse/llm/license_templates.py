"""Default text templates for license detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_literal_df

# Exact-match phrases mapped to their labels. The first three name the main licenses.
MAIN_LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
OTHER_LICENSE_NAMES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by 4.0": "cc-by",
    "cc by-sa": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}

# Opening text of each standard notice, by label. A match needs only this fraction of its words.
NOTICE_COVERAGE = 0.7
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction"
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License."
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software"
    ),
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the default templates as a DataFrame. Phrases use their text as ``template`` name."""
    phrases = [
        (text, label, text, 1.0)
        for text, label in (MAIN_LICENSE_NAMES | OTHER_LICENSE_NAMES).items()
    ]
    notices = [
        (f"{label} notice", label, text, NOTICE_COVERAGE)
        for label, text in NOTICES.items()
    ]
    schema = StructType.fromDDL(
        "template string, label string, text string, min_coverage double"
    )
    return create_literal_df(spark, phrases + notices, schema)
