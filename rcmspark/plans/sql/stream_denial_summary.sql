-- The streamed denial summary equals the batch mart, without the refresh stamp.
SELECT * EXCLUDE (refreshed_at) FROM denial_summary_mart
