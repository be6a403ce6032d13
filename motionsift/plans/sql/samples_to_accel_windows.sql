SELECT w.* EXCLUDE (features), features[1] AS ax1, features[2] AS ax2, features[3] AS ax3, features[4] AS ax4,
       features[5] AS ax5, features[6] AS ax6, features[7] AS ax7, features[8] AS ax8, features[9] AS ax9,
       features[10] AS ax10, features[11] AS ax11, features[12] AS ax12, (s.activity <= 3)::INT AS activity
FROM {{sample_windows}} AS w
LEFT JOIN activity_spans AS s
  ON s.recording_id = w.recording_id AND s.activity BETWEEN 1 AND 6
 AND s.first_sample <= w.first_sample AND w.first_sample + 11 <= s.last_sample
QUALIFY row_number() OVER (PARTITION BY w.recording_id, w.first_sample ORDER BY annotated_at DESC, span_id DESC) = 1
