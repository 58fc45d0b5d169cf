"""Small test tables covering the edge cases of every rule.

All sites, companies, reports and corrupted files here are synthetic test data.
"""

import random

from tests.support import at, make_pdf

ALPHA_BASE_URL = "https://alpha.example"
BETA_BASE_URL = "https://annual-report.beta2021.example/mirror"
ENERGY_LISTING_PATH = "/company-directory/industry/energy?page="
FOOD_LISTING_PATH = "/company-directory/industry/food?page="
FILLER = "Revenue rose in the quarter. "


def page(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">x</a>' for href in hrefs)


def _add_row_ids(rows: list[tuple], repeat_every: int | None = None) -> list[tuple]:
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    return rows_with_ids + (rows_with_ids[::repeat_every] if repeat_every else [])


def _make_page_fetches() -> list[tuple]:
    acme_html = page(
        "/f/NYSE_ACME_2020.pdf",
        "/f/NYSE_ACME_2021.pdf",
        "/f/NYSE_ACME_2021.pdf",
        "/f/NYSE_ACME_2019.pdf",
        "/f/UPPER_2022.PDF",
        "/f/query_2022.pdf?dl=1",
        "/f/space_2022.pdf ",
        "//cdn.example/id120209.pdf",
        "bare_2023.pdf",
        "/2023/.pdf",
        "/2021/annual-report.pdf",
        "/2022/annual-report.pdf",
        "/Annual-Report?year=2024&amp;view=full",
        "&#47;f&#x2F;broken_2024.pdf",
        "https://cdn.example/shared_2025.pdf",
        "/Company/partner",
        "",
    )
    edge_case_html = (
        "<!-- <a href='/Company/hidden'> --><SCRIPT>'<a href=\"/Company/script\">'</SCRIPT>"
        "<A\n title='a > b' HREF=/Company/bare><a href='/first' href='/Company/last'><a href>"
        "<abbr href='/Company/abbr'><a data-href='/Company/data'><a href='/Company/cut"
    )
    listing_html = page(
        "/Company/acme",
        "/Company/acme",
        "/company/lower",
        f"{ALPHA_BASE_URL}/Company/absolute",
    )
    fetches = [
        (
            1,
            f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}1",
            10,
            200,
            listing_html + page("/Company/down", f"{ENERGY_LISTING_PATH}6"),
        ),
        (
            1,
            f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}1",
            120,
            304,
            page("/Company/acme", "/Company/late"),
        ),
        (1, f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}1", 120, None, None),
        (9, f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}2", 11, 200, edge_case_html),
        (
            1,
            f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}3",
            11,
            500,
            page("/Company/on-error-page"),
        ),
        (1, f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}3", 11, 404, ""),
        (1, f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}4", 11, None, None),
        (1, f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}5", 30.99, 200, None),
        (
            1,
            f"{ALPHA_BASE_URL}{ENERGY_LISTING_PATH}6",
            31,
            200,
            page("/Company/deep", f"{ENERGY_LISTING_PATH}6", f"{ENERGY_LISTING_PATH}1"),
        ),
        (1, f"{ALPHA_BASE_URL}{FOOD_LISTING_PATH}2", 12, 200, page("/Company/acme")),
        (1, f"{ALPHA_BASE_URL}/Company/acme", 5, 200, acme_html),
        (1, f"{ALPHA_BASE_URL}/Company/acme", 100, 200, page("/f/NYSE_ACME_2024.pdf")),
        (
            1,
            f"{ALPHA_BASE_URL}/Company/late",
            6,
            200,
            page("/f/LSE_LATE_2023.pdf", "/f/nopages_2023.pdf"),
        ),
        (1, f"{ALPHA_BASE_URL}/Company/down", 13, 503, page("/f/unreachable_2021.pdf")),
        (
            1,
            f"{ALPHA_BASE_URL}/Company/deep",
            14,
            200,
            page("/f/deep_2021.pdf", "/Company/deeper"),
        ),
        (
            1,
            f"{ALPHA_BASE_URL}/Company/deeper",
            14,
            200,
            page("/Company/deepest", "/Company/acme"),
        ),
        (
            1,
            f"{ALPHA_BASE_URL}{ALPHA_BASE_URL}/Company/absolute",
            15,
            200,
            page("/f/absolute_2020.pdf"),
        ),
        (2, f"{BETA_BASE_URL}{FOOD_LISTING_PATH}5", 16, 200, page("/Company/bolt")),
        (
            2,
            f"{BETA_BASE_URL}/Company/bolt",
            17,
            200,
            page("/", "about", "https://cdn.example/shared_2025.pdf"),
        ),
    ]
    rows = [
        (site, url, at(day), status, None, html)
        for site, url, day, status, html in fetches
    ]
    return _add_row_ids(rows, repeat_every=5)


def _make_pdf_downloads() -> list[tuple]:
    scope3_pdf = make_pdf(
        [["Scope 3 (upstream) was reported", "a \\ b – €5"], [], ["%%EOF"]], True, True
    )
    scope1_pdf = make_pdf([["Scope 1 was measured", "", " padded "]])
    corrupt_pdf = make_pdf([["fine"], ["Scope 3 " * 40]], deflate=True).replace(
        b"x\x9c", b"x\x00", 1
    )
    downloads = [
        (f"{ALPHA_BASE_URL}/f/NYSE_ACME_2020.pdf", 20, 200, scope1_pdf),
        (f"{ALPHA_BASE_URL}/f/NYSE_ACME_2020.pdf", 20, 200, scope3_pdf),
        (f"{ALPHA_BASE_URL}/f/NYSE_ACME_2020.pdf", 130, 500, b"oops"),
        (f"{ALPHA_BASE_URL}/f/NYSE_ACME_2021.pdf", 21, 200, scope1_pdf),
        (f"{ALPHA_BASE_URL}/f/NYSE_ACME_2021.pdf", 131, 200, scope3_pdf[:-40]),
        (f"{ALPHA_BASE_URL}/f/NYSE_ACME_2024.pdf", 22, 200, scope3_pdf),
        (f"{ALPHA_BASE_URL}/f/UPPER_2022.PDF", 23, 200, scope1_pdf),
        (f"{ALPHA_BASE_URL}/f/UPPER_2022.PDF", 133, 200, scope1_pdf),
        (f"{ALPHA_BASE_URL}/2021/annual-report.pdf", 24, 200, scope1_pdf),
        (f"{ALPHA_BASE_URL}/2022/annual-report.pdf", 134, 200, scope3_pdf),
        (f"{ALPHA_BASE_URL}/unlinked/annual-report.pdf", 150, 200, scope3_pdf),
        (f"{ALPHA_BASE_URL}/2023/.pdf", 25, 200, None),
        ("bare_2023.pdf", 25, 200, b"<html>Sign in</html>"),
        (f"{ALPHA_BASE_URL}/f/broken_2024.pdf", 26, 200, corrupt_pdf),
        (f"{ALPHA_BASE_URL}/f/LSE_LATE_2023.pdf", 27, 399, scope3_pdf),
        (f"{ALPHA_BASE_URL}/f/nopages_2023.pdf", 27, 200, make_pdf([])),
        (f"{ALPHA_BASE_URL}/f/absolute_2020.pdf", 28, 400, scope1_pdf),
        (f"{ALPHA_BASE_URL}/f/absolute_2020.pdf", 29, None, None),
        ("https://cdn.example/shared_2025.pdf", 30, 200, scope1_pdf),
        (f"{ALPHA_BASE_URL}/a/empty.pdf", 31, 200, b""),
        (f"{ALPHA_BASE_URL}/b/empty.pdf", 31, 200, None),
        (f"{ALPHA_BASE_URL}/c/Empty.pdf", 31, 200, scope1_pdf),
    ]
    rows = [
        (1 + day % 2, url, at(day), status, None, None, body)
        for url, day, status, body in downloads
    ]
    return _add_row_ids(rows, repeat_every=3)


def _make_report_pages() -> list[tuple]:
    records = [
        ("NYSE_ACME_2020.pdf", 3, 3, 1, "b SCOPE III"),
        ("NYSE_ACME_2020.pdf", 1, 3, 2, "Climate é first"),
        ("NYSE_ACME_2020.pdf", 2, 3, 3, "Scope 3 will be"),
        ("NYSE_ACME_2020.pdf", 2, 3, 4, None),
        ("NYSE_ACME_2021.pdf", 1, 2, 5, "old"),
        ("NYSE_ACME_2021.pdf", 1, 2, 5, "𝔸 Scope 3\r\n"),
        ("NYSE_ACME_2021.pdf", 2, 2, 5, "was reported"),
        ("NYSE_NULL_2020.pdf", 1, 1, 6, "Scope 3 report"),
        ("gap.pdf", 1, 2, 7, "emissions"),
        ("gap.pdf", 3, 2, 7, "beyond the count"),
        ("grown.pdf", 1, 1, 8, "complete at first"),
        ("grown.pdf", 1, 2, 9, "then longer"),
        ("a.pdf.pdf", 1, 1, 10, ""),
        ("shouting.PDF", 1, 1, 11, "sco"),
    ]
    return _add_row_ids(
        [
            (name, page_no, n_pages, at(day), text)
            for name, page_no, n_pages, day, text in records
        ],
        4,
    )


def _make_text_files() -> list[tuple]:
    texts = {
        "NYSE_ACME_2020.txt": "Scope 3 emissions were reported.",
        "NYSE_ACME_2021.txt": "Scope 1, 2, and 3 were disclosed.",
        "NYSE_ACME_2023.txt": "Scope 3 was calculated net of goodwill.",
        "LSE_BOLT_2020.txt": "We reported Scope 3.",
        "LSE_BOLT_2021.txt": "Climate first, then SCOPE III carbon footprint\xa0\x1c",
        "fund1-LSE_BOLT_2021.txt": "the microscope is wide; 𝔸will",
        "LSE_BOLT_2022.txt": "\ufeffScope 30 report\r\n"
        + FILLER * 20
        + "\r\n\r\nwe will see",
        "report_12_OTC_2021.txt": "scope\n3 reported\r\r"
        + FILLER * 50
        + "\n\nScope 3 measured" * 3,
        "report_7_OTC_2022.txt": "İİİ scope \n  3 and scope 3 report"
        + FILLER * 40
        + "\n\n",
        "NYSE_ABC_2021_9f.txt": "x" * 1000,
        "nyse_abc_2020.txt": " " + "x" * 1000,
        "_hidden é%20.txt": "Environmental ΟΔΟΣ and Sustainability" + FILLER * 30,
        "a.txt.b.txt": "Total emissions fell.",
        "empty.txt": "",
        "NYSE_SKIP_2020.TXT": "Scope 3 report",
    }
    files = {name: text.encode() for name, text in texts.items()}
    files |= {
        "NYSE_NULL_2020.txt": None,
        "latin.txt": b"caf\xe9",
        "surrogate.txt": b"\xed\xa0\x80",
    }
    return [
        (name, at(day), content) for day, (name, content) in enumerate(files.items())
    ]


def _make_labeled_excerpts(rng: random.Random) -> list[tuple]:
    edge_case_texts = [
        None,
        "",
        "!!! - ?",
        "Scope-3, CO_2! É - b e\u0301 ½ 𝔸𝔹",
        ' quote " back\\slash\\", tab\t\r\nline\rend\n',
        '""',
        "#hash,\\",
        "scope 3 and emissions " * 60,
    ]
    phrases = {
        0: "Scope 1 boiler fuel and fleet diesel",
        1: "Scope 3 supplier freight was reported",
    }
    rows = [
        ("train", "A", "NYSE", "2020", text, n % 2, " name ")
        for n, text in enumerate(edge_case_texts)
    ]
    rows += [
        ("validation", None, None, None, text, 0, None) for text in edge_case_texts[:3]
    ]
    rows += [
        ("train", None, None, None, None, None, None),
        ("test", "", "", "007", "x", 1, ""),
    ]
    rows += [
        (split, "B", "OTC", "2021", phrases[1], 2, "b")
        for split in ("train", "validation")
    ]
    for i in range(70):
        label = int(i % 3 == 0)
        text = " ".join(
            rng.sample(phrases[label].split(), 4) + rng.sample(FILLER.split(), 2)
        )
        split = "validation" if i % 5 == 0 else "train"
        rows.append(
            (
                split,
                "C",
                rng.choice(["LSE", "Unknown", "aim", None]),
                "2022",
                text,
                label,
                "c",
            )
        )
    return _add_row_ids(rows)


def _make_excerpt_vectors(excerpts: list[tuple], rng: random.Random) -> list[tuple]:
    ones = [1.0] * 63
    invalid_vectors = [
        None,
        [],
        ones,
        *(ones + [last] for last in (None, float("nan"), float("-inf"))),
    ]
    vectors = [
        [rng.randint(-4, 4) / 4 + (row[6] == 1) for _ in range(64)]
        for row in excerpts[:-2]
    ]
    vectors[4 : 4 + len(invalid_vectors)] = invalid_vectors
    vectors[20:32] = [vectors[20]] * 12
    return _add_row_ids([(vector,) for vector in vectors])


def _make_label_uploads() -> list[tuple]:
    csv_contents = [
        None,
        "",
        "\ufeff\n\r\n",
        "text_excerpt,label",
        '\ufeff"label",x,text_excerpt,label,exchange\r\n1,,"a\r\nb",0,LSE\r\n\r\n"0",,"q""q"tail,,""\r\n',
        'text_excerpt,label\nshort\n""\na"b\\,yes\nlone\rreturn, 1\n ,1\n,\n',
        'text_excerpt,label\nfine,1\n"never closed,1\n',
        'text_excerpt,label\n"closed only in looks"",1',
        "text_excerpt,label\na,1,\n",
        "text_excerpt, label\na,1\n",
        "text\na,1\n",
    ]
    return _add_row_ids(
        [("labels.csv", at(day), text) for day, text in enumerate(csv_contents)]
    )


def _make_prediction_log(rng: random.Random) -> list[tuple]:
    rows = []

    def add_row(
        run_id, model, stage, label, prediction, score, c=None, fold=None, epoch=None
    ):
        logged_at = at(rng.choice([3, 3.5, 9.999, 10, 40]))
        rows.append(
            (
                run_id,
                model,
                stage,
                c,
                fold,
                epoch,
                rng.randint(1, 95),
                label,
                prediction,
                score,
                logged_at,
            )
        )

    for _ in range(1500):
        label = rng.choice([0, 0, 0, 1, 1, 2, None])
        edge_case_score = rng.choice([None, float("nan"), float("inf"), 900.0, -900.0])
        add_row(
            rng.choice([1, 1, 1, 2, 3]),
            rng.choice(["logistic_regression", "svm", "network", "another"]),
            rng.choice(["grid", "cv", "final", "epoch_train", "epoch_validation"]),
            label,
            rng.choice([label, label, 0, 1, None]),
            edge_case_score if rng.random() < 0.05 else rng.gauss(label or -1, 1),
            rng.choice([0.1, 0.5, 1.0, None, float("nan")]),
            rng.choice([0, 1, 2, None]),
            rng.choice([1, 2, 4, 7, 20, 21, None]),
        )
    # Run 4 has tied models and hyperparameters, evaluated on a single class with identical margins.
    for model in ("zebra", "network", "svm", "another"):
        for stage, c in (("final", None), ("cv", None), ("grid", 1.0), ("grid", 0.5)):
            add_row(4, model, stage, 1, 1, 2.0, c, fold=0)
    # In run 5, the validation loss plateaus (an exact tie) before the best epoch.
    for epoch, score in enumerate([0.0, 1.0, 1.0, 0.5, 0.9, 9.0], start=1):
        add_row(5, "network", "epoch_validation", 1, 1, score, epoch=epoch)
    return _add_row_ids(rows, repeat_every=7)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    excerpts = _make_labeled_excerpts(rng)
    return {
        "crawl_sites": [
            (1, ALPHA_BASE_URL),
            (2, BETA_BASE_URL),
            (3, ALPHA_BASE_URL),
            (4, "https://silent.example"),
        ],
        "page_fetches": _make_page_fetches(),
        "pdf_downloads": _make_pdf_downloads(),
        "report_pages": _make_report_pages(),
        "text_files": _make_text_files(),
        "labeled_excerpts": excerpts,
        "excerpt_vectors": _make_excerpt_vectors(excerpts, rng),
        "label_uploads": _make_label_uploads(),
        "prediction_log": _make_prediction_log(rng),
        "stop_words": [("and",), ("the",), ("was",), ("IN",)],
        "saved_model": [
            ("<intercept>", None, -0.25),
            ("scope", 1.5, 0.5),
            ("scope emissions", 2.5, 3.0),
            ("reported", None, 9.0),
            ("nan", 0.0, 4.0),
            ("revenue rose", 3.0, -2.0),
        ],
        "encoder_tokens": [
            (token, [rng.uniform(-1, 1) for _ in range(20)])
            for token in ("[UNK]", "scope", "3", "1", "and", "nan", "freight", "fuel")
        ],
    }
