"""Naive reference implementations of the neural networks and regressions that SQL cannot express."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def load_stored_members(data_dir: str, model_id: str) -> list[dict[str, np.ndarray]]:
    members: dict[int, dict] = {}
    for row in pq.read_table(
        f"{data_dir}/model_weights.parquet", filters=[("model_id", "=", model_id)]
    ).to_pylist():
        members.setdefault(row["member_no"], {})[row["tensor_name"]] = np.reshape(
            row["weights"], row["dims"]
        )
    return [members[member_no] for member_no in sorted(members)]


def predict_up_probability(
    tensors: dict[str, np.ndarray], x: np.ndarray, stride: int = 1, dilation: int = 1
) -> np.ndarray:
    """Run the CNN forward pass on inputs of shape (samples, channels, rows, columns), one kernel offset at a time."""
    block = 1
    while f"conv{block}.weight" in tensors:
        kernel = tensors[f"conv{block}.weight"]
        kernel = kernel if kernel.ndim == 4 else kernel[..., None]
        kernel_h, kernel_w = kernel.shape[2:]
        padded = np.pad(x, ((0, 0), (0, 0), (kernel_h // 2,) * 2, (kernel_w // 2,) * 2))
        row_starts = np.arange(0, padded.shape[2] - dilation * (kernel_h - 1), stride)
        x = sum(
            np.einsum(
                "oc,nchw->nohw",
                kernel[:, :, i, j],
                padded[:, :, row_starts + i * dilation, j : j + x.shape[3]],
            )
            for i in range(kernel_h)
            for j in range(kernel_w)
        )
        names = (
            f"conv{block}.bias",
            *(f"norm{block}.{param}" for param in ("mean", "var", "weight", "bias")),
        )
        bias, mean, variance, scale, shift = (
            tensors[name][:, None, None] for name in names
        )
        x = (x + bias - mean) / np.sqrt(variance + 1e-5) * scale + shift
        x = np.where(x < 0, 0.01 * x, x)
        x = np.stack(
            [x[:, :, row : row + 2].max(axis=2) for row in range(0, x.shape[2], 2)],
            axis=2,
        )
        block, stride, dilation = block + 1, 1, 1
    down_logit, up_logit = (
        x.reshape(len(x), -1) @ tensors["head.weight"].T + tensors["head.bias"]
    ).T
    return 1 / (1 + np.exp(down_logit - up_logit))


def render_images(
    pixels: pd.DataFrame, height: int, width: int
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the distinct sample keys and their binary images from a table of foreground (x, y) pixels."""
    keys = [name for name in pixels.columns if name not in ("x", "y")]
    sample_idx = pixels.groupby(keys, dropna=False, sort=False).ngroup()
    images = np.zeros((sample_idx.max() + 1, height, width))
    mask = pixels["y"].notna()
    images[
        sample_idx[mask],
        height - 1 - pixels["y"][mask].astype(int),
        pixels["x"][mask].astype(int),
    ] = 1
    return pixels[keys].drop_duplicates().reset_index(drop=True), images


def standardize_inputs(
    images: np.ndarray, samples: pd.DataFrame, *keys: str
) -> np.ndarray:
    """Z-score images within each (keys, year) group and return them as single-channel inputs."""
    result = np.empty(images.shape)
    for indices in samples.groupby(
        [*keys, samples["date"].map(lambda date: date.year)]
    ).indices.values():
        result[indices] = (images[indices] - images[indices].mean()) / images[
            indices
        ].std()
    return result[:, None]


def rank_normalize_columns(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    ranks = df.groupby("date")[columns].rank()
    min_rank, max_rank = (
        ranks.groupby(df["date"]).transform(agg) for agg in ("min", "max")
    )
    return df.assign(**(2 * (ranks - min_rank) / (max_rank - min_rank) - 1).fillna(0))


def with_intercept(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features.to_numpy(float)])


def total_loss(method: str, y: np.ndarray, y_pred: np.ndarray) -> float:
    if method == "ols":
        return ((y - y_pred) ** 2).sum()
    p = np.clip(y_pred, 1e-15, 1 - 1e-15)
    return -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()


def forecast(method: str, features: pd.DataFrame, coef: np.ndarray) -> np.ndarray:
    linear = with_intercept(features) @ coef
    return linear if method == "ols" else (1 + np.tanh(linear / 2)) / 2


def fit_regression(
    method: str, features: pd.DataFrame, target: pd.Series
) -> pd.DataFrame:
    """Fit by iteratively reweighted least squares and return (term, coef, tstat, r2_fit); NaN if near-singular."""
    x = with_intercept(features)
    y = target.to_numpy(float)
    terms = pd.DataFrame(
        {
            "term": ["const", *features.columns],
            "coef": np.nan,
            "tstat": np.nan,
            "r2_fit": np.nan,
        }
    )
    coef = np.zeros(x.shape[1])
    for _ in range(200):
        fitted = forecast(method, features, coef)
        weight = np.ones(len(y)) if method == "ols" else fitted * (1 - fitted)
        info_matrix = x.T @ (x * weight[:, None])
        if np.linalg.eigvalsh(info_matrix)[0] < 1e-10:
            return terms
        coef = coef + np.linalg.solve(info_matrix, x.T @ (y - fitted)) / 2
    loss = total_loss(method, y, fitted)
    variance = np.diag(np.linalg.inv(info_matrix)) * (
        loss / (len(y) - len(coef)) if method == "ols" else 1
    )
    return terms.assign(
        coef=coef,
        tstat=coef / np.sqrt(variance),
        r2_fit=1 - loss / total_loss(method, y, y.mean()),
    )


def fit_with_oos_r2(
    method: str, df: pd.DataFrame, features: list[str], min_history: int
) -> pd.DataFrame:
    """Fit ``y`` from 2024 on and add the out-of-sample R2 of a pre-2024 fit against each stock's pre-2024 mean."""
    is_test = df["date"].map(lambda date: date.year >= 2024)
    train, test = df[~is_test], df[is_test]
    history = train.groupby("stock_id")["y"].agg(["mean", "size"])
    baseline = (
        test["stock_id"]
        .map(history["mean"][history["size"] >= min_history])
        .fillna(train["y"].mean())
    )
    predicted = forecast(
        method,
        test[features],
        fit_regression(method, train[features], train["y"])["coef"].to_numpy(),
    )
    losses = [
        total_loss(method, test["y"].to_numpy(), y_pred)
        for y_pred in (predicted, baseline.to_numpy())
    ]
    return fit_regression(method, test[features], test["y"]).assign(
        oos_r2=1 - losses[0] / losses[1]
    )
