SELECT DISTINCT community FROM {{counted_rows}}
