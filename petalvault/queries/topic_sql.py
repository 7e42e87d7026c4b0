"""DuckDB SQL for the topic queries that do not parse payloads."""

DISTINCT_MESSAGES = "SELECT DISTINCT * FROM topic_messages"

OFFSET_AUDIT = """
    WITH messages AS (
        SELECT partition_no, offset_no, sent_at, count(*) AS copies
        FROM topic_messages GROUP BY ALL),
    placed AS (
        SELECT *, max(offset_no) OVER lower_offsets AS previous,
            max(sent_at) OVER lower_offsets AS newest
        FROM messages
        WINDOW lower_offsets AS (PARTITION BY partition_no ORDER BY offset_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
        count(*) AS n_messages, sum(copies - 1)::BIGINT AS n_redelivered,
        coalesce(sum(offset_no - previous - 1), 0)::BIGINT AS n_missing,
        count(*) FILTER (offset_no - previous > 1) AS n_gaps,
        count(*) FILTER (sent_at < newest - INTERVAL 10 MINUTE) AS n_late
    FROM placed GROUP BY partition_no"""

GROUP_LAG = f"""
    WITH ranges AS (
        SELECT partition_no, min(offset_no) AS lowest, max(offset_no) AS highest
        FROM topic_messages GROUP BY ALL),
    assigned AS (
        SELECT unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name, *
        FROM ranges),
    saved AS (
        SELECT group_name, partition_no,
            last(next_offset ORDER BY committed_at, next_offset) AS resume
        FROM offset_commits GROUP BY ALL),
    starts AS (
        SELECT group_name, partition_no,
            coalesce(resume NOT BETWEEN lowest AND highest + 1, true) AS was_reset,
            if(was_reset, lowest, resume) AS start_offset
        FROM assigned LEFT JOIN saved USING (group_name, partition_no))
    SELECT group_name, s.partition_no, start_offset, was_reset, count(offset_no) AS n_unread,
        min(sent_at) AS oldest_unread
    FROM starts s LEFT JOIN ({DISTINCT_MESSAGES}) m
        ON m.partition_no = s.partition_no AND offset_no >= start_offset
    GROUP BY ALL"""

BURSTS = f"""
    WITH pauses AS (
        SELECT partition_no, sent_at,
            sent_at - lag(sent_at) OVER (PARTITION BY partition_no ORDER BY sent_at) AS pause
        FROM ({DISTINCT_MESSAGES}) WHERE sent_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 10 SECOND)
            OVER (PARTITION BY partition_no ORDER BY sent_at) AS burst
        FROM pauses)
    SELECT partition_no, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
        count(*) AS n_messages
    FROM numbered GROUP BY partition_no, burst"""

REWINDS = """
    SELECT *, lag(next_offset) OVER (
        PARTITION BY group_name, partition_no ORDER BY committed_at, next_offset) AS previous_offset
    FROM offset_commits QUALIFY next_offset < previous_offset"""

BACKLOG_FROM_REPLAY_TIME = """
    SELECT DISTINCT partition_no, offset_no, sent_at FROM topic_messages
    QUALIFY offset_no >= min(offset_no) FILTER (sent_at >= TIMESTAMPTZ '2025-03-16 00:00:00+00')
        OVER (PARTITION BY partition_no)"""
