"""Reference text of common public licences and their notices, used for licence detection."""

from __future__ import annotations

# Short phrases that explicitly name a licence, mapped to its label. Every occurrence is reported.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""


def _gnu_templates(name: str, version: str) -> list[str]:
    return [
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"""is free software: you can redistribute it and/or modify it under the terms of the GNU
        {name} as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version.""",
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"{title} {version}"
        for title in (f"CC {code}", f"Creative Commons {name}")
        for version in ("2.0", "3.0", "4.0")
    ]


# Templates by licence label. A text matches if it has a template's words in order, with few missing.
TEMPLATES = {
    "agpl-3": _gnu_templates("Affero General Public License", "3"),
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "bsd-2-clause": [_BSD_CONDITIONS],
    "bsd-3-clause": [
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ],
    "cc-by": _creative_commons_templates("BY", "Attribution"),
    "cc-by-nc": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nd": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "cc0": ["CC0 1.0 Universal"],
    "gpl-2": _gnu_templates("General Public License", "2"),
    "gpl-3": _gnu_templates("General Public License", "3"),
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "lgpl-2.1": _gnu_templates("Lesser General Public License", "2.1"),
    "lgpl-3": _gnu_templates("Lesser General Public License", "3"),
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ],
    "mpl-2": [
        "Mozilla Public License, version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ],
    "unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ],
}
