"""License detection rules that match license names, notices and license text excerpts.

Each line has a label, a match type and a regular expression. Patterns run against lowercase
words joined by single spaces, so "GPL-2.0+" is normalized to `gpl 2 0`. Angle brackets enclose
the anchor keywords: a rule is only evaluated around those words. If rules of the same match type
match the same span, the earlier rule takes precedence.
"""

import re
from typing import NamedTuple

from lexiloupe.errors import InvalidSettings

# Confidence of each match type. When detections overlap, the higher priority wins.
PRIORITIES = {"mention": 0.4, "name": 0.7, "exact": 0.9, "text": 1.0}

_PATTERN_MACROS = {
    "VERSION": "(?:version |ver |v ?)?",
    "LICENSE": "licen[sc]e",
    "GRANTED": "(?:licen[sc]ed|released|distributed|published|available|provided)",
    "NONCOMMERCIAL": "non ?commercial",
    "NODERIVATIVES": "no ?deriv(?:atives|s|ative works)",
    "SHAREALIKE": "share ?alike",
    "ORDINARY": "(?<!lesser )(?<!library )(?<!affero )",
    "FOUNDATION": "as published by the free software foundation (?:either )?",
}
_KEYWORD_PATTERN = re.compile(r"(.*)<([^<>()?! ]+)>(.*)")
_ATOM = re.compile(r"\\.|\[(?:\\.|[^]\\])+]|[. ]")
_INNERMOST_GROUP = re.compile(r"\(([^()]*)\)(?:([*+]|\{\d+,})|\{(?:\d*,)?(\d+)})?")


class LicenseRule(NamedTuple):
    """A rule that matches one of `keywords` directly between the `before` and `after` patterns."""

    label: str
    priority: float
    signature: str
    before: str
    keywords: tuple[str, ...]
    after: str

    @property
    def reach(self) -> int:
        """The maximum number of context words the rule needs on either side of its keyword."""
        return max(_max_matched_spaces(self.before), _max_matched_spaces(self.after))


def _max_matched_spaces(pattern: str) -> int:
    """Return an upper bound on the spaces `pattern` can match, expanding innermost groups first."""

    def expand_group(group: re.Match) -> str:
        alternatives, is_unbounded, max_repeats = group.groups()
        n_spaces = max(
            alternative.count(" ") for alternative in alternatives.split("|")
        )
        if n_spaces and is_unbounded:
            raise InvalidSettings(
                f"a rule must bound how often words repeat: {pattern}"
            )
        return " " * n_spaces * int(max_repeats or 1) + "x"

    simplified = _ATOM.sub(
        lambda atom: "( )" if re.fullmatch(atom[0], " ") else "x", pattern
    )
    while _INNERMOST_GROUP.search(simplified):
        simplified = _INNERMOST_GROUP.sub(expand_group, simplified)
    return simplified.count(" ")


def parse_rules(table: str) -> tuple[LicenseRule, ...]:
    """Parse a rule table in this module's format, skipping blank lines and `#` comments."""
    lines = (line.strip() for line in table.splitlines())
    return tuple(
        _parse_rule(line) for line in lines if line and not line.startswith("#")
    )


def _parse_rule(line: str) -> LicenseRule:
    label, kind, signature = [*line.split(maxsplit=2), "", ""][:3]
    expanded = re.sub(
        "|".join(_PATTERN_MACROS), lambda macro: _PATTERN_MACROS[macro[0]], signature
    )
    match = _KEYWORD_PATTERN.fullmatch(expanded)
    if not match or kind not in PRIORITIES:
        raise InvalidSettings(
            f"a rule is a label, one of {[*PRIORITIES]} and <keywords>: {line}"
        )
    before, keywords, after = match.groups()
    return LicenseRule(
        label, PRIORITIES[kind], signature, before, tuple(keywords.split("|")), after
    )


# Literal phrases for the three most common notices. The standard report also counts them separately.
BASE_RULES = parse_rules("""
mit                 exact    under the <mit> license
apache-2            exact    <apache> license version 2
cc-by-nc            exact    <cc> by nc
""")

RULES = BASE_RULES + parse_rules("""
# MIT and its relatives
mit                 exact    under (?:the terms of )?(?:the |an? )?<mit>(?: style)? LICENSE
mit                 exact    GRANTED under (?:the )?<mit>
mit                 exact    <spdx> license identifier mit
mit                 exact    sous (?:la )?licence <mit>
mit                 exact    unter der <mit> lizenz
mit                 exact    bajo (?:la )?licencia <mit>
mit                 name     <mit> LICENSEd?
mit                 name     <expat> LICENSE
mit                 name     <opensource> org licenses? mit
mit                 text     permission is <hereby> granted free of charge to any person obtaining a copy of this software
mit                 text     shall be included in all copies or <substantial> portions of the software
mit-0               exact    <mit> no attribution
mit-0               exact    <spdx> license identifier mit 0
x11                 name     (?:mit )?<x11> LICENSE
x11                 text     the name of the x <consortium> shall not be used
isc                 exact    <spdx> license identifier isc
isc                 name     <isc> LICENSEd?
isc                 text     for any purpose with or without <fee> is hereby granted provided that
ncsa                name     university of illinois <ncsa> open source LICENSE
ncsa                name     <ncsa> LICENSE
json                text     the software shall be used for good not <evil>
hpnd                name     historical permission notice and <disclaimer>
curl                name     <curl> LICENSE
postgresql          name     <postgresql> LICENSE
postgresql          text     for any purpose without <fee> and without a written agreement
upl-1               name     universal <permissive> LICENSE(?: VERSION1 0)?
blueoak-1           name     blue <oak> model LICENSE

# BSD
0bsd                exact    <0bsd>
0bsd                exact    zero clause <bsd>(?: LICENSE)?
0bsd                exact    <bsd> zero clause(?: LICENSE)?
bsd-1-clause        exact    <bsd> 1 clause
bsd-2-clause        exact    <bsd> (?:2|two) clause(?: simplified)?(?: LICENSE)?
bsd-2-clause        exact    (?:2|two) clause <bsd>(?: LICENSE)?
bsd-2-clause        name     simplified <bsd>(?: LICENSE)?
bsd-2-clause        name     <freebsd> LICENSE
bsd-2-clause-patent exact    <bsd> 2 clause (?:plus )?patent
bsd-3-clause        exact    <bsd> (?:3|three) clause(?: new or revised)?(?: LICENSE)?
bsd-3-clause        exact    (?:3|three) clause <bsd>(?: LICENSE)?
bsd-3-clause        name     (?:new|modified|revised) <bsd>(?: LICENSE)?
bsd-3-clause        text     may (?:not )?be used to <endorse> or promote products derived from this software
bsd-3-clause-clear  exact    <bsd> 3 clause clear
bsd-3-clause-clear  name     clear <bsd> LICENSE
bsd-4-clause        exact    <bsd> (?:4|four) clause
bsd-4-clause        exact    (?:4|four) clause <bsd>(?: LICENSE)?
bsd-4-clause        name     original <bsd> LICENSE
bsd-4-clause        text     all advertising materials <mentioning> features or use of this software
bsd                 name     <bsd>(?: style| like)? LICENSEd?
bsd                 name     GRANTED under (?:the |a )?<bsd>
bsd                 text     <redistribution> and use in source and binary forms

# Apache
apache-2            exact    <apache> (?:software )?LICENSE VERSION2(?: 0)?
apache-2            exact    <apache> VERSION2(?: 0)? LICENSEd?
apache-2            exact    GRANTED under (?:the )?<apache> VERSION2(?: 0)?
apache-2            exact    <spdx> license identifier apache 2 0
apache-2            exact    <apache> org licenses license 2 0
apache-2            exact    (?:LICENSE|licencia|lizenz) <apache> VERSION2(?: 0)?
apache-2            exact    <apache> lizenz VERSION2(?: 0)?
apache-2            text     licensed to the <apache> software foundation asf under one or more
apache-1.1          exact    <apache> (?:software )?LICENSE VERSION1 1
apache-1.1          exact    <spdx> license identifier apache 1 1
apache-1.0          exact    <apache> (?:software )?LICENSE VERSION1 0
apache              name     <apache> (?:software )?LICENSEd?
ecl-2               name     <educational> community LICENSE(?: VERSION2 0)?

# GNU
agpl-3              exact    <affero> general public LICENSE (?:agpl )?VERSION3(?: 0)?
agpl-3              exact    <affero> general public LICENSE FOUNDATIONversion 3
agpl-3              exact    <affero> gpl VERSION3(?: 0)?
agpl-3              exact    <agpl> VERSION3(?: 0)?
agpl-3              exact    <agplv3|agpl3>
agpl-1              exact    <agpl> VERSION1(?: 0)?
agpl                name     (?:gnu )?<affero> (?:general public LICENSE|gpl)
agpl                mention  <agpl>
lgpl-3              exact    <lesser> general public LICENSE (?:lgpl )?VERSION3(?: 0)?
lgpl-3              exact    <lesser> general public LICENSE FOUNDATIONversion 3
lgpl-3              exact    <lgpl> VERSION3(?: 0)?
lgpl-3              exact    <lgplv3|lgpl3>
lgpl-2.1            exact    <lesser> general public LICENSE (?:lgpl )?VERSION2 1
lgpl-2.1            exact    <lesser> general public LICENSE FOUNDATIONversion 2 1
lgpl-2.1            exact    <lgpl> VERSION2 1
lgpl-2.1            exact    <lgplv2|lgpl2> 1
lgpl-2              exact    (?:library|lesser) general public <license|licence> VERSION2(?: 0)?
lgpl-2              exact    (?:library|lesser) general public <license|licence> FOUNDATIONversion 2
lgpl-2              exact    <lgpl> VERSION2(?: 0)?
lgpl-2              exact    <lgplv2|lgpl2>
lgpl                name     (?:gnu )?(?:library|lesser) general public <license|licence>
lgpl                name     (?:gnu )?<lesser> gpl
lgpl                mention  <lgpl>
gpl-3               exact    ORDINARYgeneral public <license|licence> (?:gpl )?VERSION3(?: 0)?
gpl-3               exact    ORDINARYgeneral public <license|licence> FOUNDATIONversion 3
gpl-3               exact    version 3 of the <gnu> general public LICENSE
gpl-3               exact    ORDINARY<gpl> VERSION3(?: 0)?
gpl-3               exact    <gplv3|gpl3>
gpl-3               text     is a free <copyleft> license for software and other kinds of works
gpl-2               exact    ORDINARYgeneral public <license|licence> (?:gpl )?VERSION2(?: 0)?
gpl-2               exact    ORDINARYgeneral public <license|licence> FOUNDATIONversion 2
gpl-2               exact    version 2 of the <gnu> general public LICENSE
gpl-2               exact    ORDINARY<gpl> VERSION2(?: 0)?
gpl-2               exact    <gplv2|gpl2>
gpl-1               exact    ORDINARYgeneral public <license|licence> (?:FOUNDATION)?version 1
gpl-1               exact    <gplv1|gpl1>
gpl                 name     (?:gnu )?ORDINARYgeneral public <license|licence>
gpl                 name     <gnu> (?:gpl|public LICENSE)
gpl                 name     <gnu> org (?:licenses|copyleft) gpl
gpl                 name     licence publique générale <gnu>
gpl                 name     licencia pública general (?:de )?<gnu>
gpl                 mention  <gpl>
gfdl-1.3            exact    <gnu> free documentation LICENSE VERSION1 3
gfdl-1.3            exact    <gfdl> VERSION1 3
gfdl-1.2            exact    <gnu> free documentation LICENSE VERSION1 2
gfdl-1.2            exact    <gfdl> VERSION1 2
gfdl-1.1            exact    <gnu> free documentation LICENSE VERSION1 1
gfdl                name     <gnu> (?:free documentation LICENSE|fdl)
gfdl                name     <gnu> lizenz für freie dokumentation
gfdl                text     with no <invariant> sections no front cover texts
gfdl                mention  <gfdl>
classpath-exception name     <classpath> exception
gcc-exception       name     <gcc> runtime library exception
llvm-exception      name     with <llvm> exceptions?

# Other copyleft
mpl-2               exact    <mozilla> public LICENSE (?:mpl )?VERSION2(?: 0)?
mpl-2               exact    <mpl> VERSION2(?: 0)?
mpl-2               exact    <mplv2|mpl2>
mpl-2               text     if a copy of the <mpl> was not distributed with this file
mpl-1.1             exact    <mozilla> public LICENSE (?:mpl )?VERSION1 1
mpl-1.1             exact    <mpl> VERSION1 1
mpl                 name     <mozilla> public LICENSE
npl                 name     <netscape> public LICENSE
epl-2               exact    <eclipse> public LICENSE (?:epl )?VERSION2(?: 0)?
epl-2               exact    <epl> VERSION2 0
epl-1               exact    <eclipse> public LICENSE (?:epl )?VERSION1(?: 0)?
epl-1               exact    <epl> (?:VERSION1 0|v10)
epl                 name     <eclipse> public LICENSE
edl-1               name     <eclipse> distribution LICENSE
cddl-1.1            exact    <cddl> VERSION1 1
cddl-1.0            exact    <cddl> VERSION1 0
cddl                name     common development and distribution <license|licence>(?: cddl)?
cddl                mention  <cddl>
cpl-1               name     common public <license|licence>(?: VERSION1 0)?
cpal-1              name     common public <attribution> LICENSE
ipl-1               name     <ibm> public LICENSE
eupl-1.2            exact    <eupl> VERSION1 2
eupl-1.2            exact    european union public <license|licence> VERSION1 2
eupl-1.1            exact    <eupl> VERSION1 1
eupl                name     european union public <license|licence>(?: eupl)?
eupl                mention  <eupl>
cecill-b            exact    <cecill> b
cecill-c            exact    <cecill> c
cecill-2            exact    <cecill> VERSION2(?: [01])?
cecill              mention  <cecill>
osl-3               exact    open software <license|licence> VERSION3 0
osl-3               exact    <osl> 3 0
afl-3               exact    academic free <license|licence> VERSION3 0
afl                 name     academic free <license|licence>
ms-pl               name     microsoft public <license|licence>
ms-rl               name     microsoft <reciprocal> LICENSE
rpl                 name     <reciprocal> public LICENSE
apsl                name     apple public source <license|licence>
qpl                 name     q public <license|licence>
sleepycat           name     <sleepycat> (?:public )?LICENSE
lppl                name     <latex> project public LICENSE
lppl                mention  <lppl>

# Other permissive
artistic-2          exact    <artistic> LICENSE VERSION2(?: 0)?
artistic-2          exact    <spdx> license identifier artistic 2 0
artistic-1          exact    <artistic> LICENSE VERSION1(?: 0)?
artistic            name     under the (?:terms of the )?(?:perl )?<artistic> LICENSE
artistic            text     under the same terms as (?:the )?<perl>(?: 5)?(?: programming language system)? itself
bsl-1               exact    <boost> software LICENSE(?: VERSION1 0)?
bsl-1               exact    <bsl> 1 0
zlib                name     <zlib>(?: libpng)? LICENSE
zlib                exact    <spdx> license identifier zlib
zlib                text     the origin of this software must not be <misrepresented>
libpng              name     <libpng> LICENSE
openssl             name     <openssl> LICENSE
openssl             text     includes software developed by the <openssl> project
psf-2               name     python software foundation <license|licence>
psf-2               name     <psf> LICENSE
php                 name     <php> LICENSE
ruby                name     <ruby>(?: s)? LICENSE
vim                 name     <vim> LICENSE
zpl                 name     <zope> public LICENSE
w3c                 name     <w3c> (?:software|document)(?: and document)?(?: notice and)? LICENSE
unicode             name     <unicode>(?: inc)? LICENSE
ftl                 name     <freetype>(?: project)? LICENSE
mulan-2             name     <mulan> (?:permissive software LICENSE|psl)
ofl-1.1             exact    open font <license|licence> VERSION1 1
ofl-1.1             exact    <ofl> 1 1
ofl                 name     (?:sil )?open font <license|licence>
beerware            name     <beerware>
beerware            text     you can buy me a <beer> in return
wtfpl               name     <wtfpl>

# Creative Commons
cc-by-nc-nd         exact    <cc> by nc nd
cc-by-nc-nd         exact    <attribution> NONCOMMERCIAL NODERIVATIVES
cc-by-nc-nd         exact    <creativecommons> org licenses by nc nd
cc-by-nc-nd         exact    <namensnennung> nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc-nd         exact    <attribution> pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-nd         exact    <atribución|reconocimiento> no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa         exact    <cc> by nc sa
cc-by-nc-sa         exact    <attribution> NONCOMMERCIAL SHAREALIKE
cc-by-nc-sa         exact    <creativecommons> org licenses by nc sa
cc-by-nc-sa         exact    <namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa         exact    <attribution> pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc-sa         exact    <atribución|reconocimiento> no ?comercial compartir ?igual
cc-by-nc            exact    <attribution> NONCOMMERCIAL
cc-by-nc            exact    <creativecommons> org licenses by nc
cc-by-nc            exact    <namensnennung> nicht ?kommerziell
cc-by-nc            exact    <attribution> pas d[ ’]utilisation commerciale
cc-by-nc            exact    <atribución|reconocimiento> no ?comercial
cc-by-nd            exact    <cc> by nd
cc-by-nd            exact    <attribution> NODERIVATIVES
cc-by-nd            exact    <creativecommons> org licenses by nd
cc-by-nd            exact    <namensnennung> keine bearbeitung(?:en)?
cc-by-nd            exact    <attribution> pas de modification
cc-by-nd            exact    <atribución|reconocimiento> sin ?(?:obra ?)?derivadas?
cc-by-sa            exact    <cc> by sa
cc-by-sa            exact    <attribution> SHAREALIKE
cc-by-sa            exact    <creativecommons> org licenses by sa
cc-by-sa            exact    <namensnennung> weitergabe unter gleichen bedingungen
cc-by-sa            exact    <attribution> partage dans les mêmes conditions
cc-by-sa            exact    <atribución|reconocimiento> compartir ?igual
cc-by               exact    <cc> by [1-4] [05]
cc-by               exact    creative <commons> attribution (?:LICENSE )?[1-4] [05]
cc-by               exact    <creativecommons> org licenses by
cc-by               name     creative <commons> (?:attribution|namensnennung|atribución|reconocimiento)
cc-by               mention  <cc> by
cc0                 exact    <cc0>(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0                 exact    creative <commons> (?:zero|cc0)
cc0                 exact    <creativecommons> org publicdomain zero
cc0                 text     has <waived> all copyright and related or neighbou?ring rights
cc                  mention  creative <commons>

# Data and models
odbl                name     open database <license|licence>
odbl                name     <odbl>
odc-by              name     open data <commons> attribution LICENSE
odc-by              name     <odc> by
pddl                exact    public domain <dedication> and LICENSE
cdla-permissive     name     <cdla> permissive
cdla-permissive     name     community data <license|licence> agreement permissive
cdla-sharing        name     <cdla> sharing
cdla-sharing        name     community data <license|licence> agreement sharing
ogl                 name     open government <license|licence>
etalab              name     licence <ouverte>(?: open licence)? (?:etalab|VERSION[12] 0)
dl-de               name     <datenlizenz> deutschland
fal                 name     free art <license|licence>
fal                 name     <licence> art libre
openrail            name     <openrail>
openrail            name     responsible ai <license|licence>

# Public domain
unlicense           exact    <unlicense> org
unlicense           name     <unlicense>
unlicense           text     this is free and <unencumbered> software released into the public domain
public-domain       exact    <creativecommons> org publicdomain mark
public-domain       name     (?:released|placed|dedicated|put) (?:into|in|to) the public <domain>
public-domain       name     (?:work|file|code|software|text|image|book) is in the public <domain>
public-domain       name     public <domain> mark
public-domain       name     (?:est|placée?) dans le <domaine> public
public-domain       name     (?:es de|está en el) <dominio> público
public-domain       name     ist <gemeinfrei>
gutenberg           name     project <gutenberg>(?: tm)? LICENSE

# Source-available and reserved
sspl                name     server side public <license|licence>
sspl                mention  <sspl>
busl-1.1            name     business source <license|licence>
busl-1.1            exact    <busl> 1 1
elastic             name     <elastic> LICENSE
commons-clause      name     <commons> clause
polyform            name     <polyform> (?:NONCOMMERCIAL|small business|shield|perimeter|strict|free trial)
fsl                 name     functional source <license|licence>
hippocratic         name     <hippocratic> LICENSE
eula                name     end user <license|licence> agreement
non-commercial      name     for (?:personal (?:and |or )?)?non <commercial> (?:use|purposes) only
non-commercial      name     for (?:personal (?:and |or )?)?<noncommercial> (?:use|purposes) only
proprietary         name     <proprietary> and confidential
proprietary         name     confidential and <proprietary>
proprietary         text     <unauthorized|unauthorised> (?:copying|reproduction|distribution)(?: [^ ]+){0,7} is (?:strictly )?prohibited
proprietary         text     no part of this (?:book|publication|work|document) may be <reproduced>
all-rights-reserved name     all rights <reserved>
all-rights-reserved name     tous droits <réservés|reserves|rÉservÉs>
all-rights-reserved name     alle rechte <vorbehalten>
all-rights-reserved name     todos los derechos <reservados>
all-rights-reserved name     todos os direitos <reservados>
all-rights-reserved name     tutti i diritti (?:sono )?<riservati>
all-rights-reserved name     alle rechten <voorbehouden>
""")
