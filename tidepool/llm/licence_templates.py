"""Notices and full texts of well-known licences, by SPDX identifier and form.

Forms are the one-line notice, the SPDX tag, the header of a source file, and
the text of the licence itself, which lies in ``licences/``.
"""

from __future__ import annotations

from importlib.resources import files

#: What "Licensed under ..." names, and the words of it that tell licences and versions apart.
_LINES = {
    "0BSD": ("the Zero-Clause BSD License", "zero bsd"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "affero 3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "apache 2"),
    "Artistic-2.0": ("the Artistic License 2.0", "artistic 2"),
    "BSD": ("the BSD License", "bsd"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "bsd 2"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "bsd 3"),
    "BSL-1.0": ("the Boost Software License, Version 1.0", "boost"),
    "CC0-1.0": ("CC0 1.0", "cc0"),
    "CDDL-1.0": ("the Common Development and Distribution License, version 1.0", "distribution 1 0"),
    "EPL-1.0": ("the Eclipse Public License 1.0", "eclipse 1"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "eclipse 2"),
    "GFDL-1.2": ("the GNU Free Documentation License, Version 1.2", "documentation 2"),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3", "documentation 3"),
    "GPL-2.0": ("the GNU General Public License, version 2", "general 2"),
    "ISC": ("the ISC License", "isc"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "lesser 2 1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "lesser 3"),
    "MPL-1.1": ("the Mozilla Public License 1.1", "mozilla 1"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "mozilla 2"),
    "OFL-1.1": ("the SIL Open Font License, Version 1.1", "font"),
    "Unlicense": ("the Unlicense", "unlicense"),
    "Zlib": ("the zlib License", "zlib"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_HEADER = (
    "This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your "
    "option) any later version."
)
_GNU_ONLY_HEADER = (
    "This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "License version {version} as published by the Free Software Foundation."
)
_GNU = {
    "AGPL-3.0": ("program", "Affero General Public", "3", "affero 3"),
    "GPL-1.0": ("program", "General Public", "1", "1"),
    "GPL-2.0": ("program", "General Public", "2", "2"),
    "GPL-3.0": ("program", "General Public", "3", "3"),
    "LGPL-2.0": ("library", "Library General Public", "2", "general 2"),
    "LGPL-2.1": ("library", "Lesser General Public", "2.1", "lesser 2 1"),
    "LGPL-3.0": ("library", "Lesser General Public", "3", "lesser 3"),
}

TEMPLATES = {
    "Apache-2.0 header": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "CC0-1.0 header": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide. This software is distributed without any warranty."
    ),
    "CC0-1.0 waiver": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work"
    ),
    "EPL-1.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"
    ),
    "EPL-2.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0"
    ),
    "GPL-3.0 line": "This work is licensed under the GNU General Public License, version 3",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "MIT line": "Released under the MIT License",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "MPL-1.1 header": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/"
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions"
    ),
}

#: Words without which a notice is not the licence's own; case does not count.
ESSENTIAL = {
    "Apache-2.0 header": "apache",
    "EPL-1.0 header": "eclipse",
    "EPL-2.0 header": "eclipse 2",
    "GPL-3.0 line": "general 3",
    "MIT line": "mit",
    "MPL-1.1 header": "mozilla 1",
    "MPL-2.0 header": "mozilla 2",
}


def _add(name: str, text: str, essential: str) -> None:
    TEMPLATES[name], ESSENTIAL[name] = text, essential


for _id, (_text, _words) in _LINES.items():
    _add(f"{_id} line", f"Licensed under {_text}", _words)
for _id, (_thing, _name, _version, _words) in _GNU.items():
    _add(f"{_id} header", _GNU_HEADER.format(thing=_thing, name=_name, version=_version), _words)
    _add(f"{_id} only header", _GNU_ONLY_HEADER.format(thing=_thing, name=_name, version=_version), _words)
for _id, _text in _CREATIVE_COMMONS.items():
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        _words = f"{_id} {_version[0]}"
        _add(f"CC-{_id}-{_version} line", f"Licensed under CC {_id} {_version}", _words)
        _add(
            f"CC-{_id}-{_version} notice",
            f"This work is licensed under a Creative Commons {_text} {_version} {_scope} License",
            f"{_text} {_version[0]}",
        )
for _id in sorted({n.split(" ")[0] for n in TEMPLATES}):
    _add(f"{_id} tag", f"SPDX-License-Identifier: {_id}", _id)
for _file in sorted((files("tidepool.llm") / "licences").iterdir(), key=lambda f: f.name):
    TEMPLATES[f"{_file.name.removesuffix('.txt')} text"] = _file.read_text(encoding="utf-8")
