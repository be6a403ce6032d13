SELECT message_id, features[1] AS ax1, features[2] AS ax2, features[3] AS ax3, features[4] AS ax4,
       features[5] AS ax5, features[6] AS ax6, features[7] AS ax7, features[8] AS ax8, features[9] AS ax9,
       features[10] AS ax10, features[11] AS ax11, features[12] AS ax12, activity, tstamp
FROM {{decoded_messages}}
