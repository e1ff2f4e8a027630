"""Registry of the jobs that can be run by name, listed in typical workflow order."""

from classmill.plans.audits import reports
from classmill.plans.digits import images, incremental, pixels, stored_tree
from classmill.plans.digits import job as digit_job
from classmill.plans.digits import training as digit_training
from classmill.plans.pages import cleaning, features, stored_network
from classmill.plans.pages import job as page_job
from classmill.plans.pages import training as page_training
from classmill.plans.passengers import (
    dictionaries,
    evaluation,
    outcomes,
    preparation,
    scoring,
    selection,
    studies,
)
from classmill.plans.passengers import job as passenger_job
from classmill.plans.passengers import training as passenger_training
from classmill.plans.views import steps
from classmill.streaming import digits as digit_streams
from classmill.streaming import online
from classmill.streaming import pages as page_streams
from classmill.streaming import passengers as passenger_streams

FILE_JOBS = [
    passenger_job.run_passenger_job,
    passenger_job.passenger_svm_job,
    passenger_job.passenger_svm_sweep_job,
    passenger_job.passenger_svm_grid_job,
    digit_job.run_digit_job,
    digit_job.digit_tree_job,
    digit_job.digit_tree_sweep_job,
    digit_job.digit_tree_grid_job,
    digit_job.digit_gallery_job,
    page_job.web_page_prepare_job,
    page_job.web_page_network_job,
]
INGESTION_JOBS = [
    preparation.passenger_file_ingest,
    images.digit_file_ingest,
    cleaning.web_page_file_ingest,
    incremental.digit_delivery_load,
    outcomes.passenger_label_merge,
]
INSPECTION_JOBS = [
    reports.table_shapes,
    reports.file_header_audit,
    reports.rejected_line_report,
    reports.split_class_counts,
    reports.category_count_approx,
    preparation.passenger_column_profile,
    pixels.digit_pixel_statistics,
    pixels.digit_pixel_gains,
    cleaning.web_page_type_inference,
    cleaning.web_page_sentinel_report,
    features.web_page_feature_ranges,
]
SINGLE_STEP_JOBS = [
    steps.passenger_data_lines,
    steps.passengers_without_names,
    steps.passengers_of_known_age,
    steps.passenger_vectors,
    steps.digit_scan_matrices,
    steps.first_web_pages,
    steps.web_pages_without_unknowns,
    steps.web_page_model_columns,
    steps.web_page_numbers,
]
PREPARATION_JOBS = [
    preparation.passenger_features,
    preparation.passenger_standard_scale,
    preparation.passenger_split,
    dictionaries.category_dictionary,
    dictionaries.passenger_dictionary_encode,
    dictionaries.ticket_dictionary_extend,
    images.digit_labeled_split,
    pixels.digit_bin_thresholds,
    cleaning.web_page_clean,
    features.web_page_one_hot,
    features.web_page_minmax_scale,
    features.web_page_tail_holdout,
    features.web_page_minibatches,
    features.web_page_bin_thresholds_approx,
]
TRAINING_JOBS = [
    passenger_training.passenger_svm_fit,
    passenger_training.passenger_svm_converge,
    passenger_training.passenger_svm_retrain,
    digit_training.digit_tree_fit,
    digit_training.digit_tree_reproducible_fit,
    digit_training.digit_svm_one_vs_rest,
    page_training.web_page_network_fit,
    page_training.web_page_network_history,
    stored_network.web_page_network_fine_tune,
]
COMPARISON_JOBS = [
    studies.passenger_svm_cross_validation,
    studies.passenger_svm_split_stability,
    studies.passenger_svm_learning_curve,
    studies.passenger_svm_feature_ablation,
    studies.passenger_svm_per_segment,
    selection.passenger_svm_holdout,
    selection.passenger_model_selection,
    page_training.web_page_model_comparison,
]
SCORING_JOBS = [
    scoring.passenger_svm_score,
    scoring.passenger_prediction_merge,
    scoring.passenger_ticket_ranking,
    stored_tree.digit_tree_score,
    stored_tree.digit_preview,
    stored_network.web_page_network_score,
]
EVALUATION_JOBS = [
    evaluation.passenger_svm_evaluate,
    evaluation.passenger_svm_ranking_auc,
    evaluation.passenger_svm_roc_curve,
    evaluation.passenger_svm_segment_metrics,
    evaluation.passenger_outcome_evaluation,
    preparation.passenger_scoring_drift,
    scoring.passenger_scoring_skew,
    stored_tree.digit_prediction_pairs,
    stored_tree.digit_split_accuracy,
    stored_tree.digit_tree_accuracy,
    stored_tree.digit_confusion_matrix,
    stored_tree.digit_tree_describe,
    stored_tree.digit_tree_depth_curve,
    stored_network.web_page_network_evaluate,
    stored_network.web_page_threshold_sweep,
    stored_network.web_page_worst_errors,
    stored_network.web_page_auc_approx,
]
STREAMING_JOBS = [
    passenger_streams.stream_passenger_file_score,
    passenger_streams.stream_passenger_statistics,
    passenger_streams.stream_outcome_match,
    online.stream_svm_online_fit,
    digit_streams.stream_digit_score,
    page_streams.stream_web_page_prepare,
    page_streams.stream_web_page_metrics,
]

JOBS = {
    job.__name__: job
    for job in (
        *FILE_JOBS,
        *INGESTION_JOBS,
        *INSPECTION_JOBS,
        *SINGLE_STEP_JOBS,
        *PREPARATION_JOBS,
        *TRAINING_JOBS,
        *COMPARISON_JOBS,
        *SCORING_JOBS,
        *EVALUATION_JOBS,
        *STREAMING_JOBS,
    )
}
