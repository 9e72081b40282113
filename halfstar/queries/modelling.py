"""Jobs that train on the stored ratings, then predict, evaluate on the test set, or recommend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.models import evaluation, neighbours, recommend, tuning
from halfstar.models.blend import recommend_blended, tune_weight
from halfstar.models.converged import fit_converged
from halfstar.models.effects import EffectsModel
from halfstar.models.factors import FactorModel
from halfstar.models.genre_tokens import fit_genre_effects
from halfstar.models.grid import FACTORS, MOVIE_USER_FACTORS
from halfstar.models.list_quality import liked_candidates, list_quality
from halfstar.models.own_shrinkage import tune_each_factor
from halfstar.models.taste_search import recommend_by_taste
from halfstar.operators.moments import drop_null_ratings, summarize_by_genres
from halfstar.queries.support import (
    fit_full_model,
    resolve_output_folder,
    fit_and_reload_model,
)
from halfstar.runtime import shuffle_cleanup, keeping_step, map_concurrently, step
from halfstar.sources.tables import read_table, read_tables
from halfstar.sources.versioned import write_versioned_table


def movie_effects(spark: SparkSession, data: str) -> DataFrame:
    """Fit unregularized movie effects: each movie's mean offset from the global mean rating."""
    model = EffectsModel.fit(read_table(spark, data, "ratings"), ["movie_id"], lam=0)
    mu = lit(model.mu).cast("double").alias("mu")
    return model.tables["movie_id"].select("movie_id", "n", mu, "effect")


def user_effects(spark: SparkSession, data: str) -> DataFrame:
    """Fit unregularized user effects: each user's rating bias after removing movie effects."""
    model = EffectsModel.fit(
        read_table(spark, data, "ratings"), MOVIE_USER_FACTORS, lam=0
    )
    return model.tables["user_id"]


def context_effects(spark: SparkSession, data: str) -> DataFrame:
    """Fit unregularized genres, release year and review delay effects on movie-user residuals."""
    return fit_full_model(spark, data, lam=0).levels(FACTORS[len(MOVIE_USER_FACTORS) :])


def model_regularized(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit and save the full regularized model, and return its global mean and all effects."""
    return fit_and_reload_model(
        spark, data, resolve_output_folder(spark, output, "model")
    ).parameters()


def predict_ratings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, then score the test set and write the predictions."""
    folder = resolve_output_folder(spark, output, "predictions")
    model = fit_and_reload_model(spark, data, f"{folder}/model")
    predictions = model.predict(*read_tables(spark, data, "test_ratings", "movies"))
    return write_versioned_table(predictions, f"{folder}/predictions", "predictions")


def predict_with_fallback(spark: SparkSession, data: str) -> DataFrame:
    """Predict every test row, clipped to the rating scale, and count its unseen factor levels."""
    test, movies = read_tables(spark, data, "test_ratings", "movies")
    return fit_full_model(spark, data).predict_with_fallback(
        test.drop("rating"), movies
    )


def explain_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Break down each test prediction into its five effects."""
    return fit_full_model(spark, data).explain(
        *read_tables(spark, data, "test_ratings", "movies")
    )


def residual_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute a histogram of test residuals in quarter-star bins, to show the tails RMSE hides."""
    predictions = fit_full_model(spark, data).predict(
        *read_tables(spark, data, "test_ratings", "movies")
    )
    return evaluation.residual_histogram(predictions)


def ladder_rmse(spark: SparkSession, data: str) -> DataFrame:
    """Compute the test RMSE of the six nested unregularized models.

    Each model is evaluated on the rows it can score and on the rows that all models can score.
    """
    train, test, movies = _read_train_test_movies(spark, data)
    return evaluation.ladder_errors(train, test, movies=movies)


def lambda_sweep(spark: SparkSession, data: str) -> DataFrame:
    """Compute the test RMSE for 41 lambda values from 4 to 6, and flag the best one."""
    train, test, movies = _read_train_test_movies(spark, data)
    return tuning.lambda_sweep(train, test, movies=movies)


def lambda_search(spark: SparkSession, data: str) -> DataFrame:
    """Find the best lambda from 0 to 100, for when the fixed grid's optimum is on its boundary."""
    train, test, movies = _read_train_test_movies(spark, data)
    return tuning.search_best_lambda(train, test, movies=movies)


def per_factor_shrinkage(spark: SparkSession, data: str) -> DataFrame:
    """Tune one lambda per factor on a validation split, and report the test set improvement."""
    return tune_each_factor(*_read_train_test_movies(spark, data))


def cross_validate_lambda(spark: SparkSession, data: str) -> DataFrame:
    """Cross-validate five lambda values on five folds, to avoid relying on a single split."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    return tuning.cross_validate(ratings, movies=movies)


def effect_ablation(spark: SparkSession, data: str) -> DataFrame:
    """Compute the test RMSE of the model refitted with each effect left out in turn."""
    train, test, movies = _read_train_test_movies(spark, data)
    return evaluation.effect_ablation(train, test, movies=movies)


def prediction_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report how many test ratings the model cannot score, and which effects are missing."""
    train, test, movies = _read_train_test_movies(spark, data)
    return evaluation.coverage(train, test, movies=movies)


def error_by_genre(spark: SparkSession, data: str) -> DataFrame:
    """Compute the regularized model's test RMSE per genre."""
    test, movies = read_tables(spark, data, "test_ratings", "movies")
    return evaluation.error_by_genre(
        fit_full_model(spark, data).predict(drop_null_ratings(test), movies), movies
    )


def error_by_user_activity(spark: SparkSession, data: str) -> DataFrame:
    """Compare the test RMSE with and without regularization, by user activity level."""
    train, test, movies = _read_train_test_movies(spark, data)
    return evaluation.error_by_user_activity(train, test, movies=movies)


def prediction_calibration(spark: SparkSession, data: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star bins, to find over- or underprediction."""
    test, movies = read_tables(spark, data, "test_ratings", "movies")
    return evaluation.calibration(
        fit_full_model(spark, data).predict(drop_null_ratings(test), movies)
    )


def yearly_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Backtest the movie and user model on each year, training only on earlier years."""
    return evaluation.yearly_backtest(read_table(spark, data, "ratings"))


def converged_effects(spark: SparkSession, data: str) -> DataFrame:
    """Fit regularized movie and user effects by alternating updates until convergence."""
    tables = fit_converged(read_table(spark, data, "ratings")).tables
    movie_effects_df, user_effects_df = (
        tables[factor].selectExpr(
            f"'{factor}' AS factor", f"{factor} AS id", "n", "effect"
        )
        for factor in MOVIE_USER_FACTORS
    )
    return movie_effects_df.union(user_effects_df)


def genre_token_effects(spark: SparkSession, data: str) -> DataFrame:
    """Jointly fit one effect per genre token, so unseen genre combinations are also covered."""
    return fit_genre_effects(
        summarize_by_genres(*read_tables(spark, data, "ratings", "movies"))
    )


def top_movies_by_genre(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten movies per genre by regularized mean rating."""
    return recommend.top_movies_by_genre(*read_tables(spark, data, "ratings", "movies"))


def recommend_top_movies(spark: SparkSession, data: str) -> DataFrame:
    """Recommend each user's top ten unrated movies using the movie and user effects model."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    return recommend.recommend(
        EffectsModel.fit(ratings, MOVIE_USER_FACTORS), ratings, movies
    )


def latent_factor_model(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit and save a latent factor model, and predict test ratings for known users and movies."""
    ratings, test = read_tables(spark, data, "ratings", "test_ratings")
    folder = resolve_output_folder(spark, output, "factor-model")
    with step(spark):
        FactorModel.fit(ratings).save(spark, folder)
    return (
        FactorModel.load(spark, folder)
        .predict(drop_null_ratings(test))
        .filter("baseline IS NOT NULL")
    )


def latent_factor_recommendations(spark: SparkSession, data: str) -> DataFrame:
    """Recommend each user's top ten unrated movies using the latent factor model."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    with keeping_step(spark) as retain, shuffle_cleanup(spark):
        return retain(recommend_by_taste(FactorModel.fit(ratings), ratings, movies))


def popularity_aware_recommendations(spark: SparkSession, data: str) -> DataFrame:
    """Recommend ten unrated movies per user using a tuned blend of popularity and rating."""
    ratings, movies = read_tables(spark, data, "ratings", "movies")
    weight = tune_weight(ratings, movies)
    return recommend_blended(ratings, movies, weight).withColumn("weight", lit(weight))


def recommendation_quality(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate both recommenders and a popularity baseline on users' liked test set movies."""
    ratings, test, movies = _read_train_test_movies(spark, data)
    recommenders = {
        "popular": lambda: recommend.most_popular(ratings, movies),
        "additive": lambda: recommend_top_movies(spark, data),
        "latent": lambda: latent_factor_recommendations(spark, data),
    }
    with keeping_step(spark) as retain, shuffle_cleanup(spark):
        recommendations = map_concurrently(
            spark, lambda name: (name, recommenders[name]()), recommenders
        )
        return retain(
            list_quality(dict(recommendations), liked_candidates(ratings, test, movies))
        )


def similar_movies(spark: SparkSession, data: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by item-item similarity over shared users."""
    return neighbours.most_similar(read_table(spark, data, "ratings"))


def neighbour_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Predict each test rating from the user's ratings of the most similar movies."""
    return neighbours.predict_from_neighbours(
        *read_tables(spark, data, "ratings", "test_ratings")
    )


def _read_train_test_movies(spark: SparkSession, data: str) -> list[DataFrame]:
    return read_tables(spark, data, "ratings", "test_ratings", "movies")
