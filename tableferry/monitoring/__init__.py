"""Analytics on the scheduler's run history.

``runs`` has one row per load attempt: a unique ``run_id``, ``job_id``, ``partition_token``,
``executors``, ``started_at``, ``finished_at`` and its output line, ``out_line``.
``jobs`` has one row per ``job_id``, with ``source_db``, ``target_db`` and ``target_table``.
"""
