-- The latest commit of each partition.
SELECT source, partition_id, next_offset FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY source, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
