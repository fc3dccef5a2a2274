"""Licence texts, file headers and notices to look for, by SPDX licence identifier.

Words in square brackets tell a licence from its relatives: they must stand in the document
as they are, while other words may differ. The full texts are the files in ``licenses``.
"""

from __future__ import annotations

import pkgutil

#: Full texts, with the words that a close relative of the licence does not have.
FULL_TEXTS = {
    "Apache-2.0": "", "BSD-2-Clause": "", "BSD-3-Clause": "[endorse or promote products derived from this software]",
    "CC-BY-SA-4.0": "", "CC0-1.0": "", "GPL-2.0-only": "",
    "GPL-3.0-only": "[refers to version 3 of the GNU General Public License]",
    "ISC": "", "LGPL-2.1-only": "", "LGPL-3.0-only": "", "MIT": "", "MPL-2.0": "", "NCSA": "", "OFL-1.1": "",
}

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {name}General "
        "Public License as published by the Free Software Foundation]{how}.")
_LATER, _ONLY = ", either [version {v} of the License, or (at your option) any later version]", ", [version {v}]"
_GNU_NAMES = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
              "AGPL-3.0": ("Affero ", "3")}

#: How notices name a licence.
_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
}
for _id, (_name, _v) in _GNU_NAMES.items():
    _full = f"GNU {_name}General Public License"
    _NAMES[f"{_id}-only"] = [f"{_full}, version {_v}", f"{_full} v{_v}", f"{_full} v{float(_v)}", f"GNU {_id.split('-')[0]}v{_v}"]
    _NAMES[f"{_id}-or-later"] = [f"{_full}, version {_v} or later", f"{_full} v{_v} or later", f"{_full} v{float(_v)} or later",
                                 f"GNU {_id.split('-')[0]}v{_v} or later"]
_CREATIVE_COMMONS = {}
for _id, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                   "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                   "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    _CREATIVE_COMMONS[f"CC-{_id}-4.0"] = [
        f"Licensed under [CC {_id} 4.0].", f"[SPDX-License-Identifier: CC-{_id}-4.0]",
        f"This work is licensed under a [Creative Commons {_name} 4.0] International License."]

#: Headers of source files and notices in works.
NOTICES = _CREATIVE_COMMONS | {
    name: [f"{given} under the [{called}]." for called in names for given in ("Licensed", "Released", "This work is licensed")]
    + [f"[SPDX-License-Identifier: {name}]"] for name, names in _NAMES.items()}
for _id, (_name, _v) in _GNU_NAMES.items():
    NOTICES[f"{_id}-only"].append(_GNU.format(name=_name, how=_ONLY.format(v=_v)))
    NOTICES[f"{_id}-or-later"].append(_GNU.format(name=_name, how=_LATER.format(v=_v)))
NOTICES["Apache-2.0"].append(
    "[Licensed under the Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
NOTICES["MPL-2.0"].append("This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].")
NOTICES["CC0-1.0"] = ["[SPDX-License-Identifier: CC0-1.0]", "Released under [CC0 1.0] Universal."]


def standard_templates() -> dict[str, list[str]]:
    """All texts to look for, by licence."""
    texts = {name: list(notices) for name, notices in NOTICES.items()}
    for name, telling in FULL_TEXTS.items():
        text = pkgutil.get_data(__package__, f"licenses/{name}.txt").decode()
        texts.setdefault(name, []).append(text.replace("[", "(").replace("]", ")") + telling)
    return texts
