SELECT consumer, batch_id, topic, partition_id, end_offset,
    lag(end_offset) OVER (PARTITION BY consumer, topic, partition_id ORDER BY batch_id)
        AS previous_offset,
    end_offset - previous_offset AS advance, coalesce(advance < 0, false) AS rewound, committed
FROM ({{plans/log/planned_offsets.sql}})
WHERE partition_id IS NOT NULL
