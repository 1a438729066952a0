"""Support vector classification of several classes, trained many models at
a time for cross-validation grids.

Classes are separated one pair against one and the pairwise models vote,
ties going to the first class by code point. Each binary model minimises
the L2-loss linear SVM objective

    1/2 |w|^2 + C * sum_i max(0, 1 - y_i (w.x_i + b))^2

(bias unpenalised) by the finite Newton method (Keerthi and DeCoste 2005).
A grid of costs x folds x pairs is fitted together, with one pass over the
training rows per Newton step. Rows lie in blocks of up to a million, and each
block is held by as many tasks as the cluster has to spare for it, which share
the models between them. A task adds up loss, gradient and Hessian of its
models over its block; a grouped step adds these sums for each model and solves
its small Newton system; only weight vectors reach the driver. So a pass sends
one sum for each model and block, however many tasks there are. Over a large
table the steps start from the optimum of a small part of it, which is close to
that of all rows, so that only the last few steps have to pass over them all.

The radial kernel exp(-sigma d^2) is approximated by random Fourier
features (Rahimi and Recht 2007): with w ~ N(0, 2 sigma I) and
b ~ U(0, 2 pi), sqrt(2 / D) cos(w.x + b) has inner products that approach
the kernel as D grows, so a linear model on them approximates the kernel
machine at a cost linear in the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task passes over for its models.
BLOCK_ROWS = 1_000_000
# About so many rows give the weights from which the passes over a larger table start.
START_ROWS = 50_000


@dataclass(frozen=True)
class FeatureMap:
    """Identity (linear) or random Fourier features for one kernel width."""

    sigma: float | None = None
    n_features: int = 64
    seed: int = 7

    def params(self, n_inputs: int):
        if self.sigma is None:
            return None
        rng = np.random.default_rng(self.seed)
        w = rng.normal(0.0, math.sqrt(2.0 * self.sigma), size=(n_inputs, self.n_features))
        b = rng.uniform(0.0, 2.0 * math.pi, size=self.n_features)
        return w, b, math.sqrt(2.0 / self.n_features)

    def dim(self, n_inputs: int) -> int:
        return n_inputs if self.sigma is None else self.n_features


def _featurize(x: np.ndarray, params) -> np.ndarray:
    """Features with a trailing bias column of ones."""
    if params is not None:
        w, b, scale = params
        x = scale * np.cos(x @ w + b)
    return np.hstack([x, np.ones((len(x), 1))])


@dataclass
class SvmModel:
    """One binary model: held-out fold (-1 for none), classes a (y = -1) and b (y = +1)."""

    model_id: int
    setting: int
    cost: float
    fold: int
    a: str
    b: str


def _dealt(data: DataFrame, cols: list[str], label: str, n_models: int) -> tuple[DataFrame, int]:
    """Rows by block and share of the models, each pair in a task of its own; and the number of shares."""
    rows = data.select(label, "fold", *[F.col(c).cast("double").alias(c) for c in cols])
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    shares = min(n_models, math.ceil(data.sparkSession.sparkContext.defaultParallelism / blocks))
    block = F.pmod(F.xxhash64(*cols), F.lit(blocks)).cast("int")
    rows = rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return rows.repartitionById(blocks * shares, F.col("share") * blocks + block), shares


def _model_groups(models: list[SvmModel], maps: list[FeatureMap]) -> list[list[SvmModel]]:
    """Models that differ only in the fold they leave out, groups with the same features next to each other."""
    groups = {}
    for m in sorted(models, key=lambda m: (repr(maps[m.setting]), m.model_id)):
        groups.setdefault((m.setting, m.cost, m.a, m.b), []).append(m)
    return list(groups.values())


def _square(x: np.ndarray) -> np.ndarray:
    return x.T @ x


def _square_of(x: np.ndarray, rows: np.ndarray, known: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """The square of the marked rows; known is that of other rows, which is corrected if most of them are the same."""
    if known is not None:
        others, square = known
        extra, missing = rows & ~others, others & ~rows
        if extra.sum() + missing.sum() < rows.sum():
            return square + _square(x[extra]) - _square(x[missing])
    return _square(x[rows])


def _partials(groups: list[list[SvmModel]], shares: int, maps: list[FeatureMap], weights: dict, cols: list[str], label: str):
    """mapInPandas body: loss, gradient and Hessian sums of a task's share of the models.

    Models of a group have most of their active rows in common. The Hessian sum
    is taken over the active rows of the first one, whatever their fold, and
    corrected for the rows in which a model differs. In the same way, it comes
    from that of the group before with the same features and classes, whose cost
    is another. A Hessian is symmetric, so its upper half is sent.
    """
    params = {m: m.params(len(cols)) for m in set(maps)}

    def run(batches):
        acc = {}
        for pdf in batches:
            if not len(pdf):
                continue
            x = pdf[cols].to_numpy(dtype=float)
            lab = pdf[label].to_numpy()
            fold = pdf["fold"].to_numpy()
            share, feats, pairs, known = pdf["share"].iloc[0], {}, {}, {}
            for group in groups[share * len(groups) // shares : (share + 1) * len(groups) // shares]:
                a, b, cost, kind = group[0].a, group[0].b, group[0].cost, maps[group[0].setting]
                if kind not in feats:
                    feats, pairs, known = {kind: _featurize(x, params[kind])}, {}, {}
                if (a, b) not in pairs:
                    pair = (lab == a) | (lab == b)
                    pairs[a, b] = feats[kind][pair], np.where(lab[pair] == b, 1.0, -1.0)[:, None], fold[pair][:, None]
                xm, y, held = pairs[a, b]
                if not len(xm):
                    continue
                mine = held != np.array([m.fold for m in group])
                r = 1.0 - y * (xm @ np.stack([weights[m.model_id] for m in group], axis=1))
                act, common = (r > 0) & mine, r[:, 0] > 0
                r[~act] = 0.0
                objs, grads = cost * (r * r).sum(axis=0), -2.0 * cost * (xm.T @ (y * r))
                known[a, b] = common, _square_of(xm, common, known.get((a, b)))
                for j, m in enumerate(group):
                    if not mine[:, j].any():
                        continue
                    h = 2.0 * cost * _square_of(xm, act[:, j], known[a, b])
                    o, gg, hh = acc.get(m.model_id, (0.0, 0.0, 0.0))
                    acc[m.model_id] = (o + float(objs[j]), gg + grads[:, j], hh + h)
        if acc:
            ids = list(acc)
            yield pd.DataFrame(
                {
                    "model_id": ids,
                    "obj": [acc[i][0] for i in ids],
                    "g": [acc[i][1] for i in ids],
                    "h": [acc[i][2][np.triu_indices(len(acc[i][1]))] for i in ids],
                }
            )

    return run


def _newton_steps(weights: dict):
    """applyInPandas body: add a model's partials, its penalty, and solve."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        mid = int(pdf["model_id"].iloc[0])
        w = weights[mid]
        d = len(w)
        g, h = np.sum(np.stack(pdf["g"]), axis=0), np.zeros((d, d))
        h[np.triu_indices(d)] = np.sum(np.stack(pdf["h"]), axis=0)
        h += np.triu(h, 1).T
        reg = np.ones(d)
        reg[-1] = 0.0
        obj = float(pdf["obj"].sum()) + 0.5 * float((reg * w * w).sum())
        g = g + reg * w
        h = h + np.diag(reg) + 1e-10 * np.eye(d)
        step = -np.linalg.solve(h, g)
        return pd.DataFrame({"model_id": [mid], "obj": [obj], "step": [step.tolist()]})

    return solve


def fit_svms(data: DataFrame, cols: list[str], label: str, models: list[SvmModel], maps: list[FeatureMap], tol: float = 1e-7) -> dict[int, np.ndarray]:
    """Fit every model of the list together; data needs a fold column.

    A model is done when its step or its gain vanishes. Every other step
    lowers its objective, so the passes end by themselves.
    """
    dims = {m.model_id: maps[m.setting].dim(len(cols)) + 1 for m in models}
    weights = {mid: np.zeros(d) for mid, d in dims.items()}
    parts = data.count() // START_ROWS
    if parts > 1:
        # Fewer rows with as much more cost weigh the same against the penalty.
        part = data.where(F.pmod(F.xxhash64(F.lit(parts), *cols), F.lit(parts)) == 0)
        weights = fit_svms(part, cols, label, [replace(m, cost=m.cost * parts) for m in models], maps, tol)
    rows, shares = _dealt(data, cols, label, len(_model_groups(models, maps)))
    rows = rows.cache()
    prev_obj = {mid: math.inf for mid in dims}
    prev_w = dict(weights)
    last_step = {mid: None for mid in dims}
    active = set(dims)
    while active:
        todo = _model_groups([m for m in models if m.model_id in active], maps)
        part = rows.mapInPandas(_partials(todo, shares, maps, weights, cols, label), "model_id int, obj double, g array<double>, h array<double>")
        steps = part.groupBy("model_id").applyInPandas(_newton_steps(weights), "model_id int, obj double, step array<double>").collect()
        seen = set()
        for r in steps:
            mid = r.model_id
            seen.add(mid)
            step = np.asarray(r.step)
            if r.obj > prev_obj[mid] * (1 + 1e-12) + 1e-12 and last_step[mid] is not None:
                # The last full step overshot: go back half way along it.
                last_step[mid] = last_step[mid] / 2.0
                weights[mid] = prev_w[mid] + last_step[mid]
                if np.abs(last_step[mid]).max() < tol:
                    weights[mid] = prev_w[mid]
                    active.discard(mid)
                continue
            stalled = prev_obj[mid] - r.obj <= 1e-12 * r.obj
            prev_obj[mid], prev_w[mid] = r.obj, weights[mid]
            if stalled or np.abs(step).max() < tol:
                active.discard(mid)
                continue
            last_step[mid] = step
            weights[mid] = weights[mid] + step
        active &= seen
    rows.unpersist()
    return weights


def _vote(x: np.ndarray, models: list[SvmModel], weights: dict, index: dict[str, int]) -> np.ndarray:
    """Class index won by each featurized row in the one-against-one vote of
    the pairwise models (ties to the class listed first)."""
    votes = np.zeros((len(x), len(index)))
    for m in models:
        s = x @ weights[m.model_id]
        votes[:, index[m.b]] += s > 0
        votes[:, index[m.a]] += s <= 0
    return np.argmax(votes, axis=1)


def vote_counts(data: DataFrame, cols: list[str], label: str, models: list[SvmModel], maps: list[FeatureMap], weights: dict, classes: list[str], group_fold: bool = True) -> DataFrame:
    """Confusion counts per (setting, fold, predicted, actual) of the pairwise
    vote, each row scored by the models that held its fold out."""
    params = {m: m.params(len(cols)) for m in set(maps)}
    by_key = {}
    for m in models:
        by_key.setdefault((m.setting, m.fold), []).append(m)
    index = {c: i for i, c in enumerate(classes)}

    names = np.asarray(classes, dtype=object)

    def run(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            fold = pdf["fold"].to_numpy()
            feats = {}
            for (setting, f), ms in by_key.items():
                mask = fold == f
                if not mask.any():
                    continue
                if maps[setting] not in feats:
                    feats[maps[setting]] = _featurize(x, params[maps[setting]])
                pred = names[_vote(feats[maps[setting]][mask], ms, weights, index)]
                pairs = pd.DataFrame({"predicted": pred, "actual": pdf[label].to_numpy()[mask]})
                yield pairs.value_counts().reset_index(name="n").assign(setting=setting, fold=f)

    schema = "setting int, fold int, predicted string, actual string, n bigint"
    base = data.select(label, "fold" if group_fold else F.lit(-1).alias("fold"), *[F.col(c).cast("double").alias(c) for c in cols])
    return base.mapInPandas(run, schema).groupBy("setting", "fold", "predicted", "actual").agg(F.sum("n").alias("n"))


def predict_rows(data: DataFrame, key: str, cols: list[str], classes: list[str], models: list[SvmModel], weights: dict, fmap: FeatureMap, out: str = "predicted") -> DataFrame:
    """Per row, the class chosen by the pairwise vote of one fitted setting;
    scored in Arrow batches, rows never leave their partition."""
    params = fmap.params(len(cols))
    index = {c: i for i, c in enumerate(classes)}
    key_type = dict(data.dtypes)[key]

    def run(batches):
        for pdf in batches:
            x = _featurize(pdf[cols].to_numpy(dtype=float), params)
            pred = _vote(x, models, weights, index)
            yield pd.DataFrame({key: pdf[key].to_numpy(), out: np.asarray(classes, dtype=object)[pred] if len(pdf) else np.array([], dtype=object)})

    base = data.select(key, *[F.col(c).cast("double").alias(c) for c in cols])
    return base.mapInPandas(run, f"{key} {key_type}, {out} string")


def kappa_of(cells: dict[tuple[str, str], int], classes: list[str]) -> tuple[float | None, float | None]:
    """Accuracy and Cohen's kappa of a confusion table given as cell counts."""
    t = sum(cells.values())
    if t == 0:
        return None, None
    po = sum(cells.get((c, c), 0) for c in classes) / t
    pe = sum(sum(cells.get((c, a), 0) for a in classes) * sum(cells.get((p, c), 0) for p in classes) for c in classes) / (t * t)
    return po, (None if pe == 1 else (po - pe) / (1 - pe))


def pair_models(settings: list[tuple[int, float]], folds: list[int], classes: list[str]) -> list[SvmModel]:
    out = []
    for setting, cost in settings:
        for f in folds:
            for i, a in enumerate(classes):
                for b in classes[i + 1 :]:
                    out.append(SvmModel(len(out), setting, cost, f, a, b))
    return out


def cross_validate(data: DataFrame, cols: list[str], label: str, classes: list[str], grid: list[tuple[float, FeatureMap]], folds: int) -> list[tuple[float | None, float | None]]:
    """Mean held-out accuracy and kappa over the folds, per (cost, feature map)."""
    maps = [fm for _, fm in grid]
    models = pair_models([(i, c) for i, (c, _) in enumerate(grid)], list(range(folds)), classes)
    weights = fit_svms(data, cols, label, models, maps)
    counts = vote_counts(data, cols, label, models, maps, weights, classes).collect()
    cells = {}
    for r in counts:
        cells.setdefault((r.setting, r.fold), {})[(r.predicted, r.actual)] = r.n
    out = []
    for i in range(len(grid)):
        accs, kaps = [], []
        for f in range(folds):
            acc, kap = kappa_of(cells.get((i, f), {}), classes)
            if acc is not None:
                accs.append(acc)
                kaps.append(kap if kap is not None else 0.0)
        out.append((float(np.mean(accs)) if accs else None, float(np.mean(kaps)) if kaps else None))
    return out


def fit_final(train: DataFrame, cols: list[str], label: str, classes: list[str], cost: float, fmap: FeatureMap):
    """Pairwise models for one setting on all training rows."""
    models = pair_models([(0, cost)], [-1], classes)
    weights = fit_svms(train.withColumn("fold", F.lit(-2)), cols, label, models, [fmap])
    return models, weights


def confusion_of(test: DataFrame, cols: list[str], label: str, classes: list[str], models, weights, fmap: FeatureMap) -> DataFrame:
    counts = vote_counts(test, cols, label, models, [fmap], weights, classes, group_fold=False)
    spark = test.sparkSession
    grid = spark.createDataFrame([(p, a) for p in classes for a in classes], "predicted string, actual string")
    return grid.join(counts.select("predicted", "actual", "n"), ["predicted", "actual"], "left").select(
        "predicted", "actual", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def choose(rows: list[dict], order: list[str]) -> int:
    """Index of the row with the highest kappa, ties to the smaller settings."""
    best = max(r["kappa"] if r["kappa"] is not None else -2.0 for r in rows)
    cands = [i for i, r in enumerate(rows) if (r["kappa"] if r["kappa"] is not None else -2.0) == best]
    return min(cands, key=lambda i: tuple(rows[i][k] for k in order))
