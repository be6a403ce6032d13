-- Every labelled window, with its features as a list.
SELECT window_id, subject_id, recorded_at, activity,
       [ax1, ax2, ax3, ax4, ax5, ax6, ax7, ax8, ax9, ax10, ax11, ax12] AS features,
       len([x FOR x IN features IF isfinite(x)]) = 12 AS scorable
FROM accel_windows
