"""Unoptimized Python reference implementations for validating Spark jobs whose logic SQL can't express."""

import re
import zlib
from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np

from scopesift.queries import features_sql
from tests.support import load, query_records


def extract_pdf_pages(data: bytes | None) -> list[str] | None:
    """Extract the text of each PDF page by scanning for objects instead of using the xref table."""
    if (
        not data
        or not data.startswith(b"%PDF-")
        or not data.rstrip().endswith(b"%%EOF")
    ):
        return None

    def slice_from_object(object_id: bytes) -> bytes:
        return data[data.index(b"\n%s 0 obj\n" % object_id) :]

    pages = []
    for page_id in re.search(rb"/Kids \[(.*?)\]", data)[1].split()[::3]:
        rest = slice_from_object(
            re.search(rb"/Contents (\d+)", slice_from_object(page_id))[1]
        )
        header, _, rest = rest.partition(b"\nstream\n")
        content = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        try:
            content = zlib.decompress(content) if b"FlateDecode" in header else content
        except zlib.error:
            return None
        lines = [
            line[1 : line.rindex(")")]
            for line in content.decode("cp1252").split("\n")
            if ") Tj" in line
        ]
        pages.append("\n".join(re.sub(r"\\(.)", r"\1", line) for line in lines))
    return pages


def extract_pdf_text(data: bytes | None) -> str | None:
    pages = extract_pdf_pages(data)
    return None if pages is None else "".join(f"{page}\n" for page in pages)


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text character by character. Return None if a quoted field is unterminated."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = [""]
    pos = 0
    line_start = 0
    field_start = 0
    in_quotes = False
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        step = 2 if lookahead == ('""' if in_quotes else "\r\n") else 1
        if lookahead[0] == '"' and step == 1 and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif in_quotes or text[pos : pos + step] not in (",", "\n", "\r\n"):
            fields[-1] += lookahead[0]
        elif lookahead[0] == ",":
            fields.append("")
            field_start = pos + 1
        else:
            records += [fields] * (pos > line_start)
            fields = [""]
            line_start = pos + step
            field_start = pos + step
        pos += step
    return None if in_quotes else records + [fields] * (pos > line_start)


def load_valid_vectors(data_dir: str, split: str) -> SimpleNamespace:
    """Return IDs, labels and vectors for the split's labeled excerpts that have a valid embedding."""
    embeddings = {
        row.excerpt_id: np.array(row.embedding or [], dtype=float)
        for row in load(data_dir, "excerpt_vectors")
    }
    valid_ids = {
        key
        for key, vector in embeddings.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    rows = [
        row
        for row in load_labeled_split(data_dir, split)
        if row.excerpt_id in valid_ids
    ]
    return _to_arrays(rows, np.array([embeddings[row.excerpt_id] for row in rows]))


def load_labeled_split(data_dir: str, split: str) -> list[SimpleNamespace]:
    rows = [
        row
        for row in load(data_dir, "labeled_excerpts")
        if row.split == split and row.label in (0, 1)
    ]
    return sorted(rows, key=lambda row: row.excerpt_id)


def _to_arrays(rows: list[SimpleNamespace], vectors: np.ndarray) -> SimpleNamespace:
    ids, labels = np.array([(row.excerpt_id, row.label) for row in rows]).T
    return SimpleNamespace(ids=ids, labels=labels, vectors=vectors)


def compute_tfidf(data_dir: str, split: str) -> SimpleNamespace:
    """Return IDs, labels and dense TF-IDF vectors for the split's labeled excerpts, computed with DuckDB."""
    rows = load_labeled_split(data_dir, split)
    entries = query_records(data_dir, features_sql.TFIDF_FEATURES)
    row_index_by_id = {row.excerpt_id: i for i, row in enumerate(rows)}
    matrix = np.zeros((len(rows), 1 + max(entry.term_index for entry in entries)))
    for entry in entries:
        if entry.split == split and entry.term is not None:
            matrix[row_index_by_id[entry.excerpt_id], entry.term_index] = entry.weight
    return _to_arrays(rows, matrix)


def neighbors(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int = 2
) -> list[tuple]:
    """Return (id, rank, label, neighbor, distance) tuples from a brute-force k-NN search within each class."""
    results = []
    for label in np.unique(labels):
        class_ids, class_vectors = ids[labels == label], vectors[labels == label]
        for query_id, vector in zip(class_ids, class_vectors):
            distances = np.sqrt(((class_vectors - vector) ** 2).sum(axis=1))
            order = [
                i
                for i in np.lexsort((class_ids, distances))[: k + 1]
                if class_ids[i] != query_id
            ]
            for rank, neighbor in enumerate(order[:k], start=1):
                results.append(
                    (
                        int(query_id),
                        rank,
                        int(label),
                        int(class_ids[neighbor]),
                        float(distances[neighbor]),
                    )
                )
    return results


def _build_signed_rows_and_costs(
    vectors: np.ndarray, labels: np.ndarray, c: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature rows (intercept appended, negated for label 0) and their class-balanced costs."""
    rows = np.column_stack([vectors, np.ones(len(labels))]) * (2 * labels - 1)[:, None]
    return rows, c * len(labels) / (2 * np.bincount(labels))[labels]


def objective(
    model: str,
    coefficients: np.ndarray,
    vectors: np.ndarray,
    labels: np.ndarray,
    c: float,
) -> float:
    rows, costs = _build_signed_rows_and_costs(vectors, labels, c)
    margins = rows @ coefficients
    losses = np.maximum(0, 1 - margins) if model == "svm" else np.logaddexp(0, -margins)
    return coefficients[:-1] @ coefficients[:-1] / 2 + costs @ losses


def solve_linear_model(
    model: str, vectors: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit using full Hessians: Newton's method for logistic loss, or an interior-point method for hinge loss."""
    rows, costs = _build_signed_rows_and_costs(vectors, labels, c)
    penalty = np.diag(np.append(np.ones(vectors.shape[1]), 0.0))
    coefficients = np.zeros(rows.shape[1])
    if model != "svm":
        for _ in range(12):
            error_prob = np.exp(-np.logaddexp(0, rows @ coefficients))
            hessian = penalty + rows.T * (costs * error_prob * (1 - error_prob)) @ rows
            coefficients -= np.linalg.solve(
                hessian, penalty @ coefficients - (costs * error_prob) @ rows
            )
        return coefficients

    # KKT conditions: dual * surplus = 0 and (cost - dual) * loss = 0, with margin + loss - 1 = surplus.
    dual = costs / 2
    surplus = np.ones(len(rows))
    loss = np.full(len(rows), 2.0)
    while (gap := dual @ surplus + (costs - dual) @ loss) > 1e-7 * costs.sum():
        barrier = 0.05 * gap / len(rows)
        loss_dual = costs - dual
        scaling = 1 / (loss / loss_dual + surplus / dual)
        residual = 1 - rows @ coefficients - barrier / loss_dual + barrier / dual
        hessian = penalty + rows.T * scaling @ rows
        direction = np.linalg.solve(
            hessian, (dual + scaling * residual) @ rows - penalty @ coefficients
        )
        d_dual = scaling * (residual - rows @ direction)
        d_surplus = (barrier - surplus * d_dual) / dual - surplus
        d_loss = (barrier + loss * d_dual) / loss_dual - loss
        decrease_rates = np.concatenate(
            [-d_dual / dual, d_dual / loss_dual, -d_surplus / surplus, -d_loss / loss]
        )
        step_size = 0.99 / max(1.0, decrease_rates.max())
        coefficients = coefficients + step_size * direction
        dual = dual + step_size * d_dual
        surplus = surplus + step_size * d_surplus
        loss = loss + step_size * d_loss
    return coefficients


def macro_f1(labels: Sequence[int], predictions: Sequence[int]) -> float:
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    scores = [
        2
        * np.sum((labels == k) & (predictions == k))
        / (np.sum(labels == k) + np.sum(predictions == k))
        for k in np.union1d(labels, predictions)
    ]
    return float(np.mean(scores))


def assign_ordered_folds(labels: np.ndarray, n_folds: int = 5) -> np.ndarray:
    """Return a stratified fold index for each row. Expects rows sorted by ID."""
    folds = np.zeros(len(labels), dtype=int)
    for label in (0, 1):
        class_size = np.sum(labels == label)
        folds[labels == label] = n_folds * np.arange(class_size) // class_size
    return folds
