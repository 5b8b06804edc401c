"""A small repository checkout of edge-case files. All paths and contents are synthetic."""

from textwrap import dedent

EVERY_CONSTRUCT = dedent('''\
    """Module docstring."""
    import os.path, pkg.util as u, pkg.util as again
    from . import util, sub, missing
    from .sub import *
    type Pair[T, *Ts] = tuple[T, *Ts]
    é = "naïve\\ud800 \\x00"; after = é
    a, [b, (c, *rest)], d.e, f[b] = g = 1 < a < b < 0x1F
    n: int
    z = h(z, n, key=2.50, **{**a, b"\\xff": ..., None: 1j})

    @deco(make(1))
    async def outer(p, /, q=default(), *args, r: hint() = 0, **kw) -> result():
        ""
        global z
        async with a as b, c(b):
            async for i in await q:
                yield (lambda k=inner(): k(i))()
        class Local(Base(), metaclass=meta()):
            b"not a docstring"
            size = measure()
            def method(self):
                def innermost():
                    return self.x.y()()
                return [j for j in q if (w := j) and j or not j]
        try:
            del z
        except* OSError as problem:
            raise Wrapped(f"{problem!r:>{n}} é {p}") from None
        try:
            n += 1
        except:
            pass
        match p:
            case {"k": [1, *more], **others} if more: return others
            case Point(x=0) | None: return p if q else r
            case _: assert p, (q,
                               r)

    def outer(): return 1
    ''')

_CLONE_TEMPLATE = dedent("""\
    def {0}({1}):
        total = 0
        for item in {1}:
            if item > {2}:
                total += weigh(item)
        return total
    """)

CHECKOUT = {
    "pkg/everything.py": EVERY_CONSTRUCT,
    "pkg\\windows.py": EVERY_CONSTRUCT.replace("\n", "\r\n"),
    "pkg/__init__.py": "from .util import helper\nfrom pkg import util, nothing\n",
    "pkg/util.py": "import pkg\nimport other.a\nimport pkg.util\n"
    + _CLONE_TEMPLATE.format("f", "xs", 1),
    "pkg/sub.py": "import pkg.sub\n",
    "pkg/sub/__init__.py": "from .. import everything\nfrom ... import top\nfrom .... import x\n",
    "pkg/sub/clones.py": _CLONE_TEMPLATE.format("g", "ys", "'s'")
    + _CLONE_TEMPLATE.format("h", "ys", "-1"),
    "other/a.py": "def late():\n    from other.b import thing\n    import pkg.unreadable\n",
    "other/b.py": "import pkg.util\nimport third.a\n",
    "third/a.py": "from . import b\n",
    "third/b.py": "from .a import *\nimport pkg.__init__\n",
    "top.py": "from . import pkg\nimport third.b\n",
    "pkg/empty.py": "",
    "pkg/unreadable.py": None,
    "pkg/old_mac.py": "x = 1\ry = x\r",
    "pkg/separators.py": "x = 1\n\x0c\ns = 'a\u2028b\x85c'\nt = (s,\n  x)  # \x1c",
    "pkg/invalid_bytes.py": b"s = '\xff\xef\xbf\xbd~0~1\xe2\x82'\r\xc3\nt = '\xed\xa0\x80'\n",
    "pkg/byte_order_mark.py": "\ufeffx = 1\n",
    "pkg/nul.py": "x = 1\x00\n",
    "pkg/cookie.py": "# -*- coding: latin-1 -*-\ns = 'é'; t = '\\d'\nreturn s\n",
    "pkg/syntax.py": "def x(:\n",
    "pkg/indent.py": "if x:\npass\n",
    "pkg/tabs.py": "if x:\n\ta\n        b\n",
    "pkg/deep.py": "x = " + "[" * 150 + "y" + "]" * 150 + "\n",
    "pkg/patched.py": 'x = 1\n\n# --- Task6 idempotent-replay patch (old) ---\ny = "gone"\n',
    "pkg/marker_in_string.py": 's = """\n# --- Task6 idempotent-replay patch\n"""\nt = s, s, s\n',
    "pkg/line_ten.py": "\n" * 9 + "# Do NOT Edit\n",
    "pkg/line_eleven.py": "\n" * 10 + "# do not edit\n",
    'odd names/ a, "b" 100%+#.py': "pass",
    "odd names/line\nbreak.py": "pass\n",
    ".hidden/_数据.py": "pass\n",
    "#first/.py": "pass\n",
    "a/z.py": "",
    "a.b/c.py": "",
    "a_b.py": "",
    "build/conftest.py": "",
    "Build/a.py": "",
    "x.egg-info/a.py": "",
    "redist/build.py": "",
    "contest/a.py": "",
    "Tests/a.py": "import pkg.sub\n\ndef test_a():\n    assert pkg\n",
    "tests/__init__.py": "",
    "pkg/Test_b.py": "import top\n",
    "pkg/SETUP.py": "",
    "pkg/upper.PY": "x = 1\n",
    "pkg/notes.txt": "valid = 'python'\n",
}

SERVICES = {
    "pkg\\sub.py": "def replaced(a):\n    while a:\n        a -= 1\n",
    "svc/stray.py": "def f(a):\n    if a:\n        break\n    return 1\n",
    "svc/unreadable.py": None,
}

EDITS = [
    ("third/a.py", "from . import b\nadded = 1\n"),
    ("pkg/windows.py", EVERY_CONSTRUCT),
    ("pkg/everything.py", EVERY_CONSTRUCT.replace("n: int\n", "n: int\n\n")),
    ("pkg/sub.py", "changed = True\n"),
    ("pkg/sub.py", CHECKOUT["pkg/sub.py"]),
    ("pkg/empty.py", None),
    ("pkg/syntax.py", "def x(): pass\n"),
    ("pkg/old_mac.py", "x = (\n"),
    ("pkg/unreadable.py", "found = 1\n"),
    ("pkg/new.py", ""),
    ("pkg/fleeting.py", "x = 1\n"),
    ("pkg/fleeting.py", None),
    ("pkg/notes.txt", "other = 'text'\n"),
]

REQUESTS = [
    None,
    "",
    " \t\r\n",
    "pkg/windows.py",
    " pkg\\windows.py\r\n",
    "PKG/util.py",
    "pkg/notes.txt",
    "pkg/tabs.py",
    "pkg/unreadable.py",
    "tests/__init__.py",
    "\x0cpkg/empty.py",
]
