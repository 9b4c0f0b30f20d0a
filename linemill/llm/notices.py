"""Standard notice and citation text for common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

# Short citations and opening paragraphs of public license texts, keyed by SPDX identifier.
# The AGPL and LGPL notices omit the leading "under the". With those words, a plain GPL-3.0
# notice would contain over 85% of their shingles and falsely match these licenses too.
LICENSE_NOTICES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission. This software is provided "
        'by the copyright holders and contributors "as is" and any express or implied warranties',
    ],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}


def load_license_templates(spark: SparkSession) -> DataFrame:
    """Return `LICENSE_NOTICES` as a DataFrame of templates with columns ``license`` and ``text``."""
    names, texts = zip(
        *((name, text) for name, texts in LICENSE_NOTICES.items() for text in texts)
    )
    pairs = arrays_zip(lit(list(names)), lit(list(texts)))
    return spark.range(0, 1, 1, 1).select(inline(pairs).alias("license", "text"))
